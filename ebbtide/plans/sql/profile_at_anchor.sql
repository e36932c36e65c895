SELECT s.user_id, login_last_dt, created, floor((login_last_dt - birth_date) / 365)::INT AS age, gender,
       CASE WHEN phone <> '' THEN 1 ELSE 0 END AS has_phone_number
FROM $build_sample s
LEFT JOIN $parsed_records r ON r.user_id = s.user_id AND created::DATE <= login_last_dt
QUALIFY row_number() OVER (PARTITION BY s.user_id
                           ORDER BY created DESC, birth_date NULLS LAST, gender NULLS LAST, phone NULLS LAST) = 1
