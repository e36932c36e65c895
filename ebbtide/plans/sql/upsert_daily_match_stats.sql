SELECT log_dt, user_id::VARCHAR AS user_id,
       coalesce(sum(kills), 0) / nullif(sum(deaths), 0) AS kd,
       count(*) FILTER (is_win) / count(*) AS win_rate,
       count(*) FILTER (is_left) / count(*) AS leavings_rate,
       coalesce(sum(duration_s), 0)::DOUBLE AS session_player,
       max(load_dt) AS last_load_dt
FROM (SELECT DISTINCT * FROM match_log)
WHERE user_id IS NOT NULL AND year(log_dt) = 2019
GROUP BY ALL
