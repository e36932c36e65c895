-- One row per player row and numeric feature.
FROM $raw_players
UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (mode, row_no, user_id, is_churned, gender))))
