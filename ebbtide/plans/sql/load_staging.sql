WITH audits(step, table_name, cnt, users) AS (
    SELECT 1, 'sample', count(*), count(DISTINCT user_id) FROM $build_sample
    UNION ALL SELECT 2, 'profiles', count(*), count(DISTINCT user_id) FROM $build_profiles
    UNION ALL SELECT 3, 'payments', count(*), count(DISTINCT user_id) FROM $daily_payments
    UNION ALL SELECT 4, 'reports', count(*), count(DISTINCT user_id) FROM $daily_reports
    UNION ALL SELECT 5, 'abusers', count(*), count(DISTINCT user_id) FROM $daily_abuser_sessions
    UNION ALL SELECT 6, 'logins', count(*), count(DISTINCT user_id) FROM $daily_logins
    UNION ALL SELECT 7, 'pings', count(*), count(DISTINCT user_id) FROM $daily_pings
    UNION ALL SELECT 8, 'sessions', count(*), count(DISTINCT user_id) FROM $daily_match_stats
    UNION ALL SELECT 9, 'shop', count(*), count(DISTINCT user_id) FROM $daily_shop_spend
)
SELECT *, cnt AS exported_rows FROM audits
