SELECT user_id, is_churned, login_last_dt, level, donate_total, has_payment
FROM $monthly_candidates
WHERE window_start = DATE '2019-09-01' AND level BETWEEN 1 AND 100
