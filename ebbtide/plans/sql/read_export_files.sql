SELECT file_id, line_no, folder, source_name,
       field['user_id'] AS user_id,
       field['is_churned']::INT AS is_churned,
       field['login_last_dt']::DATE AS login_last_dt,
       field['level']::INT AS level,
       field['donate_total']::DOUBLE AS donate_total,
       field['age']::INT AS age,
       field['gender'] AS gender,
       field['days_between_reg_fl']::INT AS days_between_reg_fl,
       field['days_between_fl_df']::INT AS days_between_fl_df,
       field['has_return_date']::INT AS has_return_date,
       field['has_phone_number']::INT AS has_phone_number,
       field['log_dt']::DATE AS log_dt,
       field['pay_amt']::DOUBLE AS pay_amt,
       field['trans_amt']::BIGINT AS trans_amt,
       field['reports_amt']::BIGINT AS reports_amt,
       field['sess_with_abusers_amt']::BIGINT AS sess_with_abusers_amt,
       field['disconnect_amt']::BIGINT AS disconnect_amt,
       field['session_amt']::BIGINT AS session_amt,
       field['avg_min_ping']::DOUBLE AS avg_min_ping,
       field['kd']::DOUBLE AS kd,
       field['win_rate']::DOUBLE AS win_rate,
       field['leavings_rate']::DOUBLE AS leavings_rate,
       field['session_player']::DOUBLE AS session_player,
       field['silver_spent']::DOUBLE AS silver_spent,
       field['gold_spent']::BIGINT AS gold_spent
FROM $delivered_lines
WHERE reason IS NULL
