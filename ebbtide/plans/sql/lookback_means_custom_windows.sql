SELECT user_id, metric, window_no, count(*) AS value_count, avg(amount) AS mean_value
FROM (UNPIVOT $delivered_activity ON COLUMNS(* EXCLUDE (folder, user_id, day_num)) INTO NAME metric VALUE amount)
JOIN (VALUES (1, 1, 7), (2, 8, 14), (3, 1, 31)) windows(window_no, first_day, last_day)
  ON day_num BETWEEN first_day AND last_day
WHERE folder = 'train'
GROUP BY ALL
