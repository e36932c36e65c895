-- One row per player row and feature, cleaned with the statistics of each dataset in turn.
WITH cells AS (
    FROM $raw_values
    UNION ALL BY NAME SELECT mode, row_no, user_id, is_churned, gender, 'gender' AS feature FROM $raw_players
)
SELECT c.mode, s.mode AS statistics_of, row_no, user_id, is_churned, feature,
       coalesce(CASE
           WHEN feature = 'gender' THEN (CASE WHEN gender IN ('M', 'F') THEN gender ELSE gender_mode END = 'M')::INT
           WHEN feature = 'age' AND coalesce(amount, age_median) NOT BETWEEN 7 AND 80 THEN age_median_rounded
           WHEN feature = 'age' THEN coalesce(amount, age_median)
           WHEN feature LIKE 'days_between%' AND amount < 0 THEN 0
           WHEN feature LIKE 'avg_min_ping%' AND (amount IS NULL OR amount < 0)
           THEN [ping_median_1, ping_median_2, ping_median_3, ping_median_4, ping_median_5][feature[-1]::INT]
           ELSE amount END, 0) AS amount
FROM cells c, $cleaning_statistics s
