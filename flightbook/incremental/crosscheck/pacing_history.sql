-- uses: month_end_pacing
SELECT line_item_id, pacing_as_of_date, elapsed_days, elapsed_share, contracted_impressions,
       expected_impressions_to_date, delivered_impressions_to_date, pacing_ratio,
       COLUMNS('^shortfall_'), revenue_at_risk_usd
FROM month_end_pacing
WHERE pacing_as_of_date <= DATE '2026-06-30'
