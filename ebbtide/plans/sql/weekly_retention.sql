WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', login_first_ts)::DATE AS cohort_week, week_no::INT AS week_no
    FROM accounts, range(21) numbers(week_no)
    WHERE project_id = 1234
), visits AS (
    SELECT DISTINCT user_id, date_trunc('week', login_ts)::DATE AS week FROM login_log
)
SELECT cohort_week, week_no, count(*) AS players, count(week) AS active_players, count(week) / count(*) AS retention
FROM weeks w LEFT JOIN visits v ON v.user_id = w.user_id AND week = cohort_week + 7 * week_no
WHERE cohort_week >= DATE '2019-08-05' AND cohort_week + 7 * week_no <= DATE '2019-12-23'
GROUP BY ALL
