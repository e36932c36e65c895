FROM (
    SELECT 'payment_log', log_dt, load_dt FROM payment_log
    UNION ALL SELECT 'login_log', login_ts::DATE, load_dt FROM login_log
    UNION ALL SELECT 'ping_log', log_dt, load_dt FROM ping_log
    UNION ALL SELECT 'match_log', log_dt, load_dt FROM match_log
    UNION ALL SELECT 'report_log', log_dt, load_dt FROM report_log
    UNION ALL SELECT 'shop_log', log_dt, load_dt FROM shop_log
) events(table_name, day, load_dt)
