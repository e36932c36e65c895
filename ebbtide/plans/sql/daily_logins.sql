SELECT login_ts::DATE AS log_dt, user_id::VARCHAR AS user_id,
       count(DISTINCT session_id) FILTER (is_disconnect) AS disconnect_amt,
       count(DISTINCT session_id) AS session_amt
FROM login_log
WHERE user_id IS NOT NULL AND year(login_ts) = 2019
GROUP BY ALL
