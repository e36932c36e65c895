SELECT * FROM $parsed_records
QUALIFY rank() OVER (PARTITION BY user_id ORDER BY created DESC NULLS FIRST) = 1
