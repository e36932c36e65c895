WITH RECURSIVE seats AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS played
    FROM (SELECT DISTINCT match_id, user_id FROM match_log WHERE user_id IS NOT NULL)
), links AS MATERIALIZED (
    SELECT a.user_id, b.user_id AS partner
    FROM seats a JOIN seats b ON a.match_id = b.match_id AND a.user_id <> b.user_id
    GROUP BY ALL
    HAVING count(*) >= 5 AND 20 * count(*) >= max(greatest(a.played, b.played))
), reachable AS (
    SELECT user_id, user_id AS member FROM links
    UNION
    SELECT r.user_id, partner FROM reachable r JOIN links l ON l.user_id = r.member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size,
       count(*) FILTER (member IN (SELECT user_id FROM accounts
                                   WHERE project_id = 1234 AND login_last_ts < DATE '2019-12-02')
       ) AS churned_members
FROM reachable
GROUP BY user_id
