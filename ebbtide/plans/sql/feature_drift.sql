WITH cells AS MATERIALIZED $raw_values, ranked AS (
    SELECT feature, amount, row_number() OVER (PARTITION BY feature ORDER BY amount) AS place,
           count(*) OVER (PARTITION BY feature) AS n
    FROM cells
    WHERE mode = 'train' AND amount IS NOT NULL
), cut_points AS (
    SELECT feature, list(DISTINCT amount) AS cuts
    FROM ranked, range(1, 10) tenths(k)
    WHERE place = (k * n + 9) // 10
    GROUP BY feature
), bins AS (
    SELECT feature, CASE WHEN amount IS NOT NULL THEN coalesce(len([c FOR c IN cuts IF c < amount]), 0) END AS bin,
           count(*) FILTER (mode = 'train') / (SELECT nullif(count(*), 0) FROM train_players) AS a,
           count(*) FILTER (mode = 'test') / (SELECT nullif(count(*), 0) FROM test_players) AS b
    FROM cells LEFT JOIN cut_points USING (feature)
    GROUP BY feature, bin
)
SELECT feature,
       sum((greatest(b, 1e-4) - greatest(a, 1e-4)) * ln(greatest(b, 1e-4) / greatest(a, 1e-4)))
           FILTER (a + b IS NOT NULL) AS psi,
       psi > 0.1 AS drifted,
       sum(a * (bin IS NULL)::INT) AS train_missing,
       sum(b * (bin IS NULL)::INT) AS test_missing
FROM bins
GROUP BY feature
