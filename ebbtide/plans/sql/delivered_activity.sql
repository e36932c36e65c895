-- Every pair of a delivered sample row and a daily row of the same player, with the day number.
WITH accepted AS MATERIALIZED $read_export_files
SELECT folder, user_id, 1 + (s.login_last_dt - d.log_dt) AS day_num,
       d.pay_amt, d.trans_amt, d.reports_amt, d.sess_with_abusers_amt, d.disconnect_amt, d.session_amt,
       d.avg_min_ping, d.kd, d.win_rate, d.leavings_rate, d.session_player, d.silver_spent, d.gold_spent
FROM accepted s JOIN accepted d USING (folder, user_id)
WHERE s.source_name = 'sample' AND d.source_name NOT IN ('sample', 'profiles')
