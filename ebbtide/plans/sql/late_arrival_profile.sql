SELECT DISTINCT table_name, (load_dt - day)::INT AS delay_days,
       count(*) OVER (PARTITION BY table_name, load_dt - day) AS cnt,
       cume_dist() OVER (PARTITION BY table_name ORDER BY load_dt - day) AS arrived_share
FROM $log_events
WHERE year(day) = 2019
