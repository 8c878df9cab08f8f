-- uses: merged_delivery
WITH delivery_daily AS (FROM merged_delivery)
SELECT line_item_id, event_date_local, impressions, clicks, media_cost_usd, billing_month,
       campaign_id, reporting_month, revenue_basis, gross_revenue_usd, discount_usd,
       net_revenue_usd, received_at
FROM <<fct_delivery_daily>>
JOIN (SELECT DISTINCT line_item_id, event_date_local, received_at FROM merged_delivery)
    USING (line_item_id, event_date_local)
