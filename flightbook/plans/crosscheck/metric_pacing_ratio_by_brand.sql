-- uses: metric_facts
SELECT brand, sum(COLUMNS('^impressions_to_date|^expected_impressions'))::BIGINT,
       sum(COLUMNS('^shortfall'))::BIGINT, round(sum(revenue_at_risk), 2) AS revenue_at_risk,
       round((sum(impressions_to_date) * 100000 // nullif(sum(expected_impressions), 0))::DECIMAL(28,0)
           * 0.00001, 4)::DECIMAL(38,4) AS pacing_ratio
FROM metric_facts
WHERE source = 'line_items' AND pricing_model = 'CPM'
GROUP BY brand
