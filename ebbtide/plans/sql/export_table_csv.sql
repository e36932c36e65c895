SELECT * REPLACE (
    CASE WHEN reason NOT IN ('', '\N', 'None', 'NULL', 'NA', 'NaN') THEN reason END AS reason,
    CASE WHEN message NOT IN ('', '\N', 'None', 'NULL', 'NA', 'NaN') THEN message END AS message
)
FROM report_log
