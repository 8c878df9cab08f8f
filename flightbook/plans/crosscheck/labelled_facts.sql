-- uses: dim_parent_advertisers, fct_delivery_daily, fct_line_items, fct_billing_adjustments
-- The rows of all three facts with their labels before null replacement, and with all base
-- measures. A row counts as 0 in the measures of the other facts.
WITH facts AS (
    SELECT 'delivery' AS source, COLUMNS('_id$'), event_date_local::VARCHAR AS day,
           reporting_month AS month, gross_revenue_usd AS gross_revenue, discount_usd AS discounts,
           net_revenue_usd AS net_revenue, media_cost_usd AS media_cost, impressions, clicks
    FROM fct_delivery_daily
    UNION ALL BY NAME
    SELECT 'adjustments' AS source, COLUMNS('_id$'), reason, billing_month AS month,
           adjustment_usd AS adjustments
    FROM fct_billing_adjustments
    UNION ALL BY NAME
    SELECT 'line_items' AS source, COLUMNS('_id$'), contracted_impressions,
           delivered_impressions_to_date AS impressions_to_date,
           expected_impressions_to_date AS expected_impressions,
           revenue_at_risk_usd AS revenue_at_risk,
           shortfall_to_date_impressions AS shortfall_to_date,
           shortfall_full_contract_impressions AS shortfall_full_contract
    FROM fct_line_items
)
SELECT source, f.line_item_id, f.campaign_id, f.advertiser_id, day, month, reason,
       if(source = 'delivery', COLUMNS(['gross_revenue', 'discounts', 'net_revenue', 'media_cost',
           'impressions', 'clicks']), 0),
       if(source = 'adjustments', adjustments, 0) AS adjustments,
       if(source = 'line_items', f.contracted_impressions, 0) AS contracted_impressions,
       if(source = 'line_items', COLUMNS('_to_date$|^expected|at_risk|^shortfall'), 0),
       b.parent_advertiser_name AS brand, a.advertiser_name AS advertiser,
       c.campaign_name AS campaign, c.market, f.line_item_id AS line_item, l.pricing_model
FROM facts f
LEFT JOIN dim_parent_advertisers b ON b.parent_advertiser_id = f.parent_advertiser_id
LEFT JOIN advertisers a ON a.advertiser_id = f.advertiser_id
LEFT JOIN campaigns c ON c.campaign_id = f.campaign_id
LEFT JOIN line_items l ON l.line_item_id = f.line_item_id
