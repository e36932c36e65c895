WITH players AS MATERIALIZED (
    SELECT DISTINCT folder, source_name, user_id FROM $read_export_files
), sampled AS (
    SELECT folder, user_id FROM players WHERE source_name = 'sample'
), grid AS (
    FROM unnest(['train', 'test']) f(folder),
         unnest(['payments', 'reports', 'abusers', 'logins', 'pings', 'sessions', 'shop']) s(source_name)
), counts AS (
    SELECT g.folder, g.source_name, (SELECT count(*) FROM sampled WHERE folder = g.folder) AS sampled_users,
           count(s.user_id) AS active_users, count(p.user_id) - count(s.user_id) AS unsampled_users
    FROM grid g
    LEFT JOIN players p ON p.folder = g.folder AND p.source_name = g.source_name
    LEFT JOIN sampled s ON s.folder = p.folder AND s.user_id = p.user_id
    GROUP BY g.folder, g.source_name
)
SELECT *, active_users / nullif(sampled_users, 0) AS coverage FROM counts
