SELECT phase, count(user_id) AS cnt, count(DISTINCT user_id) AS users,
       count(*) FILTER (is_churned = 1) AS churners,
       'user_id,is_churned,login_last_dt,level,donate_total' AS column_names
FROM (VALUES ('loaded', 1, 100), ('truncated', NULL, NULL), ('reloaded', 10, 60)) phases(phase, low, high)
LEFT JOIN $build_sample ON level BETWEEN low AND high
GROUP BY phase
