WITH runs AS (
    SELECT run_dt, run_dt - 30 AS period_end FROM (VALUES (DATE '2019-11-01'), (DATE '2019-12-01')) days(run_dt)
), sampled AS MATERIALIZED (
    SELECT window_end AS period_end, user_id, login_last_dt
    FROM $window_candidates
    WHERE window_start = DATE '2019-01-01' AND has_payment AND level BETWEEN 1 AND 100
), daily AS (
    SELECT 'payments' AS table_name, user_id, log_dt FROM $daily_payments
    UNION ALL SELECT 'reports', user_id, log_dt FROM $daily_reports
    UNION ALL SELECT 'abusers', user_id, log_dt FROM $daily_abuser_sessions
    UNION ALL SELECT 'logins', user_id, log_dt FROM $daily_logins
    UNION ALL SELECT 'pings', user_id, log_dt FROM $daily_pings
    UNION ALL SELECT 'sessions', user_id, log_dt FROM $daily_match_stats
    UNION ALL SELECT 'shop', user_id, log_dt FROM $daily_shop_spend
), staged AS (
    SELECT period_end, table_name, user_id, log_dt FROM daily JOIN runs ON log_dt < period_end
    UNION ALL SELECT period_end, 'sample', user_id, login_last_dt FROM sampled
    UNION ALL SELECT period_end, 'profiles', user_id, NULL FROM sampled JOIN $account_profiles USING (user_id)
)
SELECT run_dt, table_name, period_end, count(user_id) AS cnt, count(DISTINCT user_id) AS users,
       min(log_dt) AS first_dt, max(log_dt) AS last_dt
FROM (SELECT *, unnest(['sample', 'profiles', 'payments', 'reports', 'abusers', 'logins', 'pings', 'sessions', 'shop'])
                AS table_name FROM runs)
LEFT JOIN staged USING (period_end, table_name)
GROUP BY ALL
