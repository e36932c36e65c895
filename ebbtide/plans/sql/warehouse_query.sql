SELECT project_id, date_trunc('month', log_dt)::DATE AS month, count(*) AS payments,
       count(DISTINCT global_user_id) AS payers, coalesce(sum(pay_amt), 0) AS pay_amt
FROM payment_log
WHERE project_id IN (10, 20, 30) AND log_dt < DATE '2019-10-01'
GROUP BY ALL
