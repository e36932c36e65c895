FROM $daily_payments
UNION ALL BY NAME FROM $daily_reports
UNION ALL BY NAME FROM $daily_abuser_sessions
UNION ALL BY NAME FROM $daily_logins
UNION ALL BY NAME FROM $daily_pings
UNION ALL BY NAME FROM $daily_match_stats
UNION ALL BY NAME FROM $daily_shop_spend
