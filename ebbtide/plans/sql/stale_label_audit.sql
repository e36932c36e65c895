WITH states AS (
    SELECT 'stored' AS state, * FROM (SELECT DISTINCT * FROM accounts)
    UNION ALL BY NAME SELECT 'merged' AS state, * FROM $merge_account_logins
), cohorts AS (
    SELECT state, user_id,
           CASE WHEN strftime(login_last_ts, '%Y-%m') = '2019-09' THEN 'churned'
                WHEN login_first_ts < DATE '2019-08-02' AND login_last_ts > DATE '2019-10-31' THEN 'retained'
                ELSE 'neither' END AS cohort,
           ('0x' || md5('42:anchor:' || user_id)[:8])::BIGINT / 4294967296 AS draw,
           CASE cohort WHEN 'churned' THEN login_last_ts::DATE
                WHEN 'retained' THEN DATE '2019-09-01' + floor(29 * draw + 0.5)::INT END AS anchor
    FROM states
    WHERE project_id = 1234
)
SELECT coalesce(s.cohort, 'no_account') AS stored_cohort, m.cohort AS merged_cohort, count(*) AS players,
       count(*) FILTER (s.anchor <> m.anchor) AS moved_anchors
FROM cohorts m LEFT JOIN cohorts s ON s.user_id = m.user_id AND s.state = 'stored'
WHERE m.state = 'merged'
GROUP BY ALL
