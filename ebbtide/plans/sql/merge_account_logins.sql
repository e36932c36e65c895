WITH stored AS (
    SELECT DISTINCT *, true AS is_stored FROM accounts
), logins AS (
    SELECT user_id, 1234 AS project_id, min(login_ts) AS first_seen, max(login_ts) AS last_seen
    FROM login_log
    WHERE user_id IS NOT NULL AND year(login_ts) = 2019
    GROUP BY user_id
)
SELECT user_id, project_id, register_ts,
       least(s.login_first_ts, first_seen) AS login_first_ts,
       greatest(s.login_last_ts, last_seen) AS login_last_ts,
       return_ts, donate_first_ts, reg_country_name,
       CASE WHEN is_stored IS NULL THEN 'inserted'
            WHEN first_seen IS NULL OR (s.login_first_ts <= first_seen AND s.login_last_ts >= last_seen)
            THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM stored s FULL JOIN logins USING (user_id, project_id)
