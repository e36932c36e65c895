-- The Mann-Whitney statistic from the churners' mid-ranks.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY amount)
              + (count(*) OVER (PARTITION BY feature, amount) - 1) / 2 AS mid_rank
    FROM $cleaned_training_values
), areas AS (
    SELECT feature, count(*) FILTER (is_churned = 1) AS churners,
           coalesce((sum(mid_rank) FILTER (is_churned = 1) - churners * (churners + 1) / 2)
                    / nullif(churners * (count(*) - churners), 0), 0.5) AS auc
    FROM ranked
    GROUP BY feature
)
SELECT feature, auc, row_number() OVER (ORDER BY round(abs(auc - 0.5), 9) DESC, feature)::INT AS feature_rank,
       feature_no IS NOT NULL AS in_model
FROM areas LEFT JOIN $model_features USING (feature)
