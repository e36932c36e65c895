SELECT window_start, user_id, is_churned, login_last_dt, level, donate_total
FROM $monthly_candidates
WHERE has_payment AND level BETWEEN 1 AND 100
