SELECT log_dt, user_id::VARCHAR AS user_id, avg(lowest) AS avg_min_ping
FROM (SELECT log_dt, user_id, session_id, min(ping_ms) AS lowest
      FROM ping_log
      WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ping_ms IS NOT NULL AND year(log_dt) = 2019
      GROUP BY ALL)
GROUP BY ALL
