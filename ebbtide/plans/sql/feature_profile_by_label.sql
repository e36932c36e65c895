SELECT feature, is_churned, count(*) AS cnt, count(*) - count(amount) AS missing, avg(amount) AS mean_value,
       stddev_pop(amount) AS stddev_value, min(amount) AS min_value, max(amount) AS max_value
FROM $raw_values
WHERE mode = 'train'
GROUP BY ALL
