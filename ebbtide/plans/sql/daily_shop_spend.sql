SELECT log_dt, user_id::VARCHAR AS user_id,
       coalesce(sum(amount) FILTER (lower(trim(currency, ' ')) = 'silver'), 0)::DOUBLE AS silver_spent,
       coalesce(sum(amount) FILTER (lower(trim(currency, ' ')) = 'gold'), 0)::BIGINT AS gold_spent
FROM (SELECT DISTINCT * FROM shop_log)
WHERE user_id IS NOT NULL AND year(log_dt) = 2019 AND lower(trim(currency, ' ')) IN ('silver', 'gold')
GROUP BY ALL
