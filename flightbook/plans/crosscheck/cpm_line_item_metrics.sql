-- uses: metric_facts
SELECT brand, campaign, line_item, round(revenue_at_risk, 2)::DECIMAL(38,2) AS revenue_at_risk,
       impressions_to_date, expected_impressions,
       round((impressions_to_date::HUGEINT * 100000 // nullif(expected_impressions, 0))::DECIMAL(28,0)
           * 0.00001, 4)::DECIMAL(38,4) AS pacing_ratio
FROM metric_facts
WHERE source = 'line_items' AND pricing_model = 'CPM'
