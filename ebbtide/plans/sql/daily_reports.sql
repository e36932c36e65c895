SELECT log_dt, user_id::VARCHAR AS user_id, count(DISTINCT report_id) AS reports_amt
FROM report_log
WHERE user_id IS NOT NULL AND year(log_dt) = 2019
GROUP BY ALL
