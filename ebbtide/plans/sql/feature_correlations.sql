WITH cells AS MATERIALIZED (FROM $cleaned_training_values LEFT JOIN $model_features USING (feature))
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount) THEN corr(a.amount, b.amount)
       END AS correlation,
       bool_and(a.feature_no IS NOT NULL AND b.feature_no IS NOT NULL) AS both_in_model
FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.feature < b.feature
GROUP BY a.feature, b.feature
