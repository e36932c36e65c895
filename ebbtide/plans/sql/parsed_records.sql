SELECT account_id::VARCHAR AS user_id, created,
       CASE WHEN regexp_full_match(dob, '[0-9]{8}') AND dob >= '0001' THEN try_strptime(dob, '%Y%m%d')::DATE
       END AS birth_date,
       gender, phone
FROM personal_records
