-- uses: cpm_line_item_metrics
FROM cpm_line_item_metrics
ORDER BY revenue_at_risk DESC NULLS LAST, brand, campaign, line_item
LIMIT 50
