-- uses: report_risk_mart
SELECT line_item_id, contracted_impressions, expected_impressions_to_date,
       delivered_impressions AS delivered_impressions_to_date, pacing_ratio
FROM report_risk_mart
