FROM (VALUES (1, 1, 3), (2, 4, 10), (3, 11, 17), (4, 18, 24), (5, 25, 31)) windows(window_no, first_day, last_day)
