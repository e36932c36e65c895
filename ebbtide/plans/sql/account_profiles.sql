-- A profile for every account and newest personal record; tie_no 1 is the preferred one.
SELECT a.user_id::VARCHAR AS user_id,
       floor((DATE '2020-01-01' - birth_date) / 365)::INT AS age,
       gender,
       coalesce(login_first_ts::DATE - register_ts::DATE, -1)::INT AS days_between_reg_fl,
       coalesce(donate_first_ts::DATE - login_first_ts::DATE, -1)::INT AS days_between_fl_df,
       (return_ts IS NOT NULL)::INT AS has_return_date,
       CASE WHEN phone = '' THEN 0 ELSE 1 END AS has_phone_number,
       row_number() OVER (PARTITION BY a.user_id
                          ORDER BY birth_date NULLS LAST, gender NULLS LAST, phone NULLS LAST) AS tie_no
FROM (SELECT DISTINCT * FROM accounts WHERE project_id = 1234) a
LEFT JOIN $latest_record_per_user r ON r.user_id = a.user_id::VARCHAR
