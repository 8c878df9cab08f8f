-- uses: month_end_pacing
SELECT md5(line_item_id || '|2026-06-30') AS line_item_pacing_key, line_item_id, line_item_key,
       pacing_as_of_date, campaign_id, campaign_key, advertiser_id, advertiser_key,
       parent_advertiser_id, parent_advertiser_key, elapsed_days, elapsed_share,
       contracted_impressions, expected_impressions_to_date, delivered_impressions_to_date,
       pacing_ratio, COLUMNS('^shortfall_'), revenue_at_risk_usd
FROM month_end_pacing
WHERE pacing_as_of_date = DATE '2026-06-30'
