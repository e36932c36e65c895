WITH players AS MATERIALIZED $raw_players
SELECT mode, median(age) AS age_median, round_even(median(age), 0) AS age_median_rounded,
       (SELECT gender FROM players WHERE mode = modes.mode AND gender IS NOT NULL
        GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1) AS gender_mode,
       median(avg_min_ping_1) FILTER (avg_min_ping_1 >= 0) AS ping_median_1,
       median(avg_min_ping_2) FILTER (avg_min_ping_2 >= 0) AS ping_median_2,
       median(avg_min_ping_3) FILTER (avg_min_ping_3 >= 0) AS ping_median_3,
       median(avg_min_ping_4) FILTER (avg_min_ping_4 >= 0) AS ping_median_4,
       median(avg_min_ping_5) FILTER (avg_min_ping_5 >= 0) AS ping_median_5
FROM unnest(['train', 'test']) modes(mode) LEFT JOIN players USING (mode)
GROUP BY mode
