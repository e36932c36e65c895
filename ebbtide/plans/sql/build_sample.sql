SELECT * EXCLUDE (has_payment) FROM $build_sample_with_non_payers WHERE has_payment
