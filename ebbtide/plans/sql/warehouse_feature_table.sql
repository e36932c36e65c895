WITH players AS MATERIALIZED $build_sample, means AS (
    SELECT user_id, window_no,
           avg(COLUMNS(* EXCLUDE (user_id, login_last_dt, log_dt, window_no, first_day, last_day)))
    FROM (SELECT user_id, login_last_dt FROM players)
    JOIN $daily_metrics USING (user_id)
    JOIN $lookback_windows ON 1 + (login_last_dt - log_dt) BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT * EXCLUDE (tie_no)
FROM (SELECT user_id, window_no, is_churned, level, donate_total FROM players, $lookback_windows)
LEFT JOIN means USING (user_id, window_no)
JOIN $account_profiles USING (user_id)
WHERE tie_no = 1
