SELECT log_dt, global_user_id::VARCHAR AS user_id, coalesce(sum(pay_amt), 0) AS pay_amt, count(*) AS trans_amt
FROM payment_log
WHERE project_id IN (10, 20, 30) AND global_user_id IS NOT NULL AND year(log_dt) = 2019
GROUP BY ALL
