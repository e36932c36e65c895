WITH events AS (
    SELECT table_name, day FROM $log_events UNION ALL SELECT 'level_snapshots', snap_dt FROM level_snapshots
), calendar AS (
    SELECT table_name, DATE '2019-08-01' + later::INT AS day
    FROM unnest(['level_snapshots', 'payment_log', 'login_log', 'ping_log', 'match_log', 'report_log', 'shop_log'])
         tables(table_name), range(153) days(later)
), volumes AS (
    SELECT table_name, day, count(events.day) AS cnt FROM calendar LEFT JOIN events USING (table_name, day) GROUP BY ALL
)
SELECT v.table_name, v.day, v.cnt, avg(other.cnt) AS usual_cnt, v.cnt < usual_cnt / 2 AS is_short
FROM volumes v JOIN volumes other ON other.table_name = v.table_name AND abs(other.day - v.day) BETWEEN 1 AND 7
GROUP BY v.table_name, v.day, v.cnt
