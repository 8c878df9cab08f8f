SELECT billing_month, count(*) AS delivery_rows, sum(media_cost_usd) AS media_cost_usd
FROM (SELECT DISTINCT * FROM delivery_daily)
GROUP BY ALL
