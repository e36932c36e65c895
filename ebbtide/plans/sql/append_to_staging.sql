SELECT date_trunc('month', log_dt)::DATE AS month, count(*) AS cnt, count(DISTINCT user_id) AS users,
       sum(silver_spent) AS silver_spent, sum(gold_spent)::BIGINT AS gold_spent
FROM $daily_shop_spend
GROUP BY ALL
