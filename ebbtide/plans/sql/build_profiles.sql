SELECT * EXCLUDE (tie_no) FROM $account_profiles WHERE user_id IN (SELECT user_id FROM $build_sample)
