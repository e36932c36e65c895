SELECT * EXCLUDE (window_end) FROM $window_candidates WHERE window_start > DATE '2019-01-01'
