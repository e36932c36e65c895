WITH known AS (
    SELECT user_id FROM accounts WHERE project_id = 1234
), tables(table_name, players, distinct_rows) AS (
    SELECT 'accounts', list(user_id), count(DISTINCT t) FROM accounts t
    UNION ALL SELECT 'personal_records', list(account_id), count(DISTINCT t) FROM personal_records t
    UNION ALL SELECT 'level_snapshots', list(user_id), count(DISTINCT t) FROM level_snapshots t
    UNION ALL SELECT 'payment_log', list(global_user_id), count(DISTINCT t) FROM payment_log t
    UNION ALL SELECT 'login_log', list(user_id), count(DISTINCT t) FROM login_log t
    UNION ALL SELECT 'ping_log', list(user_id), count(DISTINCT t) FROM ping_log t
    UNION ALL SELECT 'match_log', list(user_id), count(DISTINCT t) FROM match_log t
    UNION ALL SELECT 'report_log', list(user_id), count(DISTINCT t) FROM report_log t
    UNION ALL SELECT 'shop_log', list(user_id), count(DISTINCT t) FROM shop_log t
)
SELECT table_name, audit.*, cnt - distinct_rows AS surplus_rows
FROM tables,
     LATERAL (SELECT count(*) AS cnt, count(DISTINCT player) AS users, count(*) - count(player) AS null_user_rows,
                     count(player) FILTER (player NOT IN (FROM known)) AS unknown_user_rows
              FROM unnest(players) rows(player)) audit
