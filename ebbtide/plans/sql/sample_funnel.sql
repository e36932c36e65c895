SELECT CASE is_churned WHEN 1 THEN 'churned' WHEN 0 THEN 'retained' ELSE 'neither' END AS cohort,
       CASE WHEN is_churned IS NULL THEN 'no_cohort'
            WHEN NOT has_snapshot THEN 'no_snapshot'
            WHEN NOT has_payment THEN 'no_payment'
            WHEN level IS NULL OR level NOT BETWEEN 1 AND 100 THEN 'bad_level'
            ELSE 'sampled' END AS outcome,
       count(*) AS players
FROM $monthly_candidates
WHERE window_start = DATE '2019-09-01'
GROUP BY ALL
