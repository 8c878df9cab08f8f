-- uses: month_end_pacing
SELECT line_item_id, coalesce(campaign_name, '(no campaign on line item)') AS campaign_name,
       pacing_as_of_date, contracted_impressions, expected_impressions_to_date,
       delivered_impressions_to_date AS delivered_impressions,
       round(elapsed_share, 4) AS flight_elapsed_share, round(pacing_ratio, 4) AS pacing_ratio,
       COLUMNS('^(shortfall_.*)_impressions$') AS "\1",
       round(revenue_at_risk_usd, 2) AS revenue_at_risk_usd
FROM month_end_pacing
LEFT JOIN campaigns USING (campaign_id)
WHERE pacing_as_of_date = DATE '2026-06-30'
  AND pricing_model = 'CPM' AND contracted_impressions IS NOT NULL
