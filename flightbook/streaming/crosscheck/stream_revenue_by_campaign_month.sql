-- uses: current_reports
WITH delivery_daily AS (FROM current_reports)
SELECT campaign_id, reporting_month, count(*) AS delivery_rows,
       sum(impressions)::BIGINT AS impressions, round(sum(COLUMNS('_revenue_usd$')), 2)
FROM <<fct_delivery_daily>>
GROUP BY ALL
