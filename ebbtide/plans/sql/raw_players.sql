-- Both raw datasets with a row number, and with every number finite or null.
SELECT mode, row_number() OVER (ORDER BY players) AS row_no, user_id, is_churned, gender,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (mode, user_id, is_churned, gender))::DOUBLE)
            THEN COLUMNS(* EXCLUDE (mode, user_id, is_churned, gender))::DOUBLE END
FROM (SELECT 'train' AS mode, * FROM train_players UNION ALL BY NAME SELECT 'test' AS mode, * FROM test_players) players
