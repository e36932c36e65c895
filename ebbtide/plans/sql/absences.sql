SELECT user_id, day AS last_login_dt, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS return_dt,
       coalesce(return_dt - 1, DATE '2019-12-31') - day AS idle
FROM (SELECT DISTINCT user_id, login_ts::DATE AS day
      FROM login_log
      WHERE user_id IS NOT NULL AND year(login_ts) = 2019)
