-- uses: fct_delivery_daily
SELECT reporting_month, round(sum(COLUMNS('^(gross|discount|net)(_revenue)?_usd$')), 2) AS "\1"
FROM fct_delivery_daily
GROUP BY reporting_month
