WITH players AS (
    SELECT DISTINCT user_id,
           coalesce(nullif(lower(trim(reg_country_name, ' ')), ''), 'unknown') AS country,
           coalesce(year(login_first_ts)::VARCHAR, 'unknown') AS first_year,
           CASE WHEN donate_first_ts < DATE '2019-09-01' THEN 'yes' ELSE 'no' END AS payer,
           strftime(login_last_ts, '%Y-%m') = '2019-09' AS has_churned
    FROM accounts
    WHERE project_id = 1234
      AND (has_churned OR (login_first_ts < DATE '2019-08-02' AND login_last_ts > DATE '2019-10-31'))
)
SELECT coalesce(p.country, 'ALL') AS country, coalesce(p.first_year, 'ALL') AS first_year,
       coalesce(p.payer, 'ALL') AS payer, count(*) AS players, count(*) FILTER (has_churned) AS churned,
       avg(has_churned::INT) AS churn_rate
FROM players p
GROUP BY CUBE (p.country, p.first_year, p.payer)
HAVING count(*) > 0
