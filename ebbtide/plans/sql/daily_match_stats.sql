SELECT * EXCLUDE (last_load_dt) FROM $upsert_daily_match_stats
