SELECT is_churned, day_num::INT AS day_num, count(DISTINCT s.user_id) AS players,
       count(DISTINCT m.user_id) AS active_players, count(match_id) AS matches,
       count(*) FILTER (is_left) AS matches_left,
       coalesce(sum(duration_s), 0) / count(DISTINCT s.user_id) AS seconds_per_player
FROM (SELECT *, unnest(range(1, 32)) AS day_num FROM $build_sample) s
LEFT JOIN (SELECT DISTINCT * FROM match_log) m
       ON m.user_id::VARCHAR = s.user_id AND log_dt = login_last_dt + (1 - day_num)::INT
GROUP BY is_churned, s.day_num
