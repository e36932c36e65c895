WITH lifetimes AS (
    SELECT donate_first_ts IS NOT NULL AS is_payer,
           (login_last_ts::DATE - login_first_ts::DATE)::INT AS lifetime_days,
           count(*) FILTER (login_last_ts < DATE '2019-12-02') AS churned,
           count(*) FILTER (login_last_ts >= DATE '2019-12-02') AS censored
    FROM (SELECT DISTINCT * FROM accounts WHERE project_id = 1234 AND login_first_ts <= login_last_ts)
    GROUP BY ALL
), risks AS (
    SELECT *, sum(churned + censored) OVER (PARTITION BY is_payer ORDER BY lifetime_days DESC)::BIGINT AS at_risk
    FROM lifetimes
)
SELECT is_payer, lifetime_days, at_risk, churned, censored,
       product(1 - churned / at_risk) OVER (PARTITION BY is_payer ORDER BY lifetime_days) AS survival
FROM risks
