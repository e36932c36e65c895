WITH cells AS (FROM $cleaned_values WHERE mode = 'test' AND statistics_of = 'train')
SELECT * EXCLUDE (row_no) FROM (
    PIVOT (SELECT *, rtrim(feature, '_12345') AS metric
           FROM cells JOIN $lookback_windows ON coalesce(TRY_CAST(feature[-1] AS INT), window_no) = window_no)
    ON metric IN (
        level, donate_total, pay_amt, trans_amt, reports_amt, sess_with_abusers_amt, disconnect_amt,
        session_amt, avg_min_ping, kd, win_rate, leavings_rate, session_player, silver_spent, gold_spent,
        age, gender, days_between_reg_fl, days_between_fl_df, has_return_date, has_phone_number
    ) USING first(amount) GROUP BY row_no, user_id, window_no
)
