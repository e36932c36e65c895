WITH players AS MATERIALIZED (
    SELECT DISTINCT a.user_id::VARCHAR AS user_id, DATE '2019-12-31' AS login_last_dt,
           (SELECT level FROM level_snapshots s
            WHERE s.user_id = a.user_id AND level IS NOT NULL AND snap_dt <= DATE '2019-12-31'
            ORDER BY snap_dt DESC, level DESC LIMIT 1) AS level,
           (SELECT coalesce(sum(pay_amt), 0) FROM payment_log
            WHERE global_user_id = a.user_id AND project_id IN (10, 20, 30) AND log_dt <= DATE '2019-12-31'
           ) AS donate_total
    FROM accounts a
    WHERE project_id = 1234 AND strftime(login_last_ts, '%Y-%m') = '2019-12'
), means AS (
    SELECT user_id, window_no,
           avg(COLUMNS(* EXCLUDE (user_id, login_last_dt, log_dt, window_no, first_day, last_day)))
    FROM (SELECT user_id, login_last_dt FROM players)
    JOIN $daily_metrics USING (user_id)
    JOIN $lookback_windows ON 1 + (login_last_dt - log_dt) BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT * EXCLUDE (tie_no)
FROM (SELECT user_id, window_no, level, donate_total FROM players, $lookback_windows)
LEFT JOIN means USING (user_id, window_no)
JOIN $account_profiles USING (user_id)
WHERE tie_no = 1
