WITH days AS MATERIALIZED $daily_match_stats, paired AS (
    SELECT user_id, anchor.log_dt AS anchor_dt, metric || '_' || window_no AS feature, amount
    FROM days anchor
    JOIN (UNPIVOT days ON kd, win_rate, leavings_rate, session_player INTO NAME metric VALUE amount) earlier
         USING (user_id)
    JOIN $lookback_windows ON 1 + (anchor.log_dt - earlier.log_dt) BETWEEN first_day AND last_day
)
PIVOT paired ON feature IN (
    kd_1, kd_2, kd_3, kd_4, kd_5,
    win_rate_1, win_rate_2, win_rate_3, win_rate_4, win_rate_5,
    leavings_rate_1, leavings_rate_2, leavings_rate_3, leavings_rate_4, leavings_rate_5,
    session_player_1, session_player_2, session_player_3, session_player_4, session_player_5
) USING avg(amount) GROUP BY user_id, anchor_dt
