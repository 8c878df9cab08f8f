-- uses: labelled_facts
SELECT line_item_id, month AS reporting_month, pricing_model, campaign AS campaign_name,
       count(DISTINCT day) AS delivery_days, round(sum(net_revenue), 2) AS net_revenue_usd
FROM labelled_facts
WHERE source = 'delivery'
GROUP BY ALL
ORDER BY net_revenue_usd DESC NULLS LAST, line_item_id, reporting_month
LIMIT 5000
