SELECT feature, feature_no::INT AS feature_no
FROM unnest([
    'session_amt_1', 'disconnect_amt_1', 'age', 'level', 'session_amt_5', 'trans_amt_2',
    'sess_with_abusers_amt_1', 'trans_amt_1', 'leavings_rate_1', 'session_player_1', 'session_amt_4',
    'session_amt_2', 'reports_amt_1', 'gender', 'trans_amt_5', 'trans_amt_3', 'sess_with_abusers_amt_2',
    'session_amt_3', 'win_rate_1', 'trans_amt_4', 'reports_amt_2', 'disconnect_amt_5', 'reports_amt_4',
    'days_between_fl_df', 'avg_min_ping_1', 'kd_1', 'disconnect_amt_2', 'reports_amt_5', 'reports_amt_3',
    'has_return_date', 'has_phone_number', 'disconnect_amt_3', 'sess_with_abusers_amt_5',
    'disconnect_amt_4', 'session_player_5', 'kd_5', 'gold_spent_1', 'session_player_2',
    'session_player_3', 'session_player_4', 'silver_spent_4', 'silver_spent_2', 'kd_3', 'avg_min_ping_2',
    'win_rate_3', 'leavings_rate_2', 'pay_amt_1', 'pay_amt_5', 'win_rate_5', 'donate_total',
    'silver_spent_1', 'sess_with_abusers_amt_3', 'leavings_rate_5', 'avg_min_ping_5', 'avg_min_ping_3',
    'leavings_rate_3', 'gold_spent_2', 'silver_spent_5', 'gold_spent_4', 'gold_spent_5',
    'silver_spent_3', 'gold_spent_3', 'days_between_reg_fl', 'avg_min_ping_4', 'pay_amt_2'
]) WITH ORDINALITY features(feature, feature_no)
