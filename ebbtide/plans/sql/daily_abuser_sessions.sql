SELECT me.log_dt, me.user_id::VARCHAR AS user_id, count(DISTINCT me.match_id) AS sess_with_abusers_amt
FROM match_log me
JOIN match_log other ON other.match_id = me.match_id AND other.user_id <> me.user_id
WHERE year(me.log_dt) = 2019
  AND EXISTS (SELECT 1 FROM report_log r
              WHERE r.reported_user_id = other.user_id AND r.user_id <> me.user_id AND r.log_dt <= me.log_dt)
GROUP BY ALL
