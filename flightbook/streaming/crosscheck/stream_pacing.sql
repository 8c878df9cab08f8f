-- uses: merged_delivery
WITH delivery_daily AS (FROM merged_delivery)
SELECT line_item_id, expected_impressions_to_date, delivered_impressions_to_date, pacing_ratio,
       shortfall_to_date_impressions, revenue_at_risk_usd
FROM <<month_end_pacing>>
WHERE pacing_as_of_date = DATE '2026-07-31'
  AND pricing_model = 'CPM' AND contracted_impressions IS NOT NULL
