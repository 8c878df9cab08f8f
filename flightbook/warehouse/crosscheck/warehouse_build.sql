-- uses: dim_parent_advertisers, dim_advertisers, dim_campaigns, dim_line_items
-- uses: fct_delivery_daily, fct_line_items, fct_billing_adjustments, mart_keys
WITH written(mart, key, amount) AS (
    SELECT 'fct_delivery_daily', delivery_key, net_revenue_usd FROM fct_delivery_daily
    UNION ALL SELECT 'fct_line_items', line_item_pacing_key, revenue_at_risk_usd FROM fct_line_items
    UNION ALL
    SELECT 'fct_billing_adjustments', billing_adjustment_key, adjustment_usd
    FROM fct_billing_adjustments
    UNION ALL SELECT 'dim_parent_advertisers', parent_advertiser_key, NULL FROM dim_parent_advertisers
    UNION ALL SELECT 'dim_advertisers', advertiser_key, NULL FROM dim_advertisers
    UNION ALL SELECT 'dim_campaigns', campaign_key, NULL FROM dim_campaigns
    UNION ALL SELECT 'dim_line_items', line_item_key, NULL FROM dim_line_items
)
SELECT owner AS table_name, count(mart) AS row_count, count(DISTINCT key) AS distinct_keys,
       count(mart) - count(key) AS null_keys,
       if(owner LIKE 'fct%', coalesce(sum(amount), 0), NULL)::DECIMAL(38,6) AS control_total
FROM mart_keys
LEFT JOIN written ON mart = owner
GROUP BY owner
