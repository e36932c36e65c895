WITH delivered AS MATERIALIZED $read_export_files, means AS (
    SELECT folder, user_id, window_no,
           avg(COLUMNS(* EXCLUDE (folder, user_id, day_num, window_no, first_day, last_day)))
    FROM $delivered_activity JOIN $lookback_windows ON day_num BETWEEN first_day AND last_day
    GROUP BY ALL
), sampled AS (
    SELECT folder, user_id, window_no, is_churned, level, donate_total
    FROM delivered, $lookback_windows
    WHERE source_name = 'sample'
), profiles AS (
    SELECT folder, user_id, age, gender, days_between_reg_fl, days_between_fl_df, has_return_date, has_phone_number
    FROM delivered
    WHERE source_name = 'profiles'
)
SELECT * FROM sampled LEFT JOIN means USING (folder, user_id, window_no) JOIN profiles USING (folder, user_id)
