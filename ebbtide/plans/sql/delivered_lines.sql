-- Every data line with its fields as a map by header name, and the reason it is rejected, if it is.
WITH split AS (
    SELECT *, [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS texts
    FROM export_lines
), headed AS (
    SELECT *, first(texts) OVER (PARTITION BY file_id ORDER BY line_no) AS names,
           [CASE WHEN t NOT IN ('', '\N', 'None', 'NULL', 'NA', 'NaN') THEN t END FOR t IN texts] AS vals
    FROM split
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id) AND line <> ''
), fields AS (
    SELECT file_id, line_no, unnest(names) AS name, unnest(vals) AS val FROM headed WHERE len(names) = len(vals)
), checked AS (
    SELECT *, regexp_full_match(val, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(val AS DOUBLE)) IS TRUE AS is_number,
           CASE WHEN val IS NULL THEN true
                WHEN name IN ('log_dt', 'login_last_dt')
                THEN strftime(TRY_CAST(val AS DATE), '%Y-%m-%d') IS NOT DISTINCT FROM val
                WHEN name IN ('donate_total', 'pay_amt', 'avg_min_ping', 'kd', 'win_rate', 'leavings_rate',
                              'session_player', 'silver_spent')
                THEN is_number
                WHEN name IN ('is_churned', 'level', 'age', 'days_between_reg_fl', 'days_between_fl_df',
                              'has_return_date', 'has_phone_number')
                THEN is_number AND TRY_CAST(val AS INT) IS NOT DISTINCT FROM TRY_CAST(val AS DOUBLE)
                WHEN name IN ('trans_amt', 'reports_amt', 'sess_with_abusers_amt', 'disconnect_amt',
                              'session_amt', 'gold_spent')
                THEN is_number AND TRY_CAST(val AS BIGINT) IS NOT DISTINCT FROM TRY_CAST(val AS DOUBLE)
                ELSE true END AS fits
    FROM fields
), records AS (
    SELECT file_id, line_no, map_from_entries(list((name, val))) AS field, bool_and(fits) AS fits,
           bool_or(name IN ('log_dt', 'login_last_dt') AND val IS NULL) AS undated
    FROM checked
    GROUP BY ALL
)
SELECT file_id, line_no, folder, source_name, line, field,
       CASE WHEN field IS NULL THEN 'field_count'
            WHEN NOT fits THEN 'bad_value'
            WHEN undated OR field['user_id'] IS NULL THEN 'no_key' END AS reason
FROM headed LEFT JOIN records USING (file_id, line_no)
