WITH flags AS (
    SELECT is_churned = 1 AS churned, unnest(['flag_all', 'leavings', 'disconnects', 'losses']) AS rule,
           unnest([1, leavings_rate_1, disconnect_amt_1 / nullif(session_amt_1, 0), 1 - win_rate_1]) AS score
    FROM $raw_players
    WHERE mode = 'train'
), counts AS (
    SELECT rule, count(*) FILTER (score > 0.28554 AND churned) AS tp,
           count(*) FILTER (score > 0.28554 AND NOT churned) AS fp,
           count(*) FILTER (churned) - tp AS fn, count(*) FILTER (NOT churned) - fp AS tn
    FROM flags
    GROUP BY rule
)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS churn_precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS churn_recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM counts
