-- uses: cpm_line_item_metrics
SELECT line_item, impressions_to_date, expected_impressions, revenue_at_risk, pacing_ratio
FROM cpm_line_item_metrics
ORDER BY pacing_ratio NULLS LAST, line_item
LIMIT 25
