SELECT days::INT AS idle_days, count(user_id) AS absences, count(return_dt) AS returned,
       count(DISTINCT user_id) AS players, count(return_dt) / nullif(count(user_id), 0) AS return_rate
FROM range(1, 91) lengths(days) LEFT JOIN $absences ON idle >= days
GROUP BY days
