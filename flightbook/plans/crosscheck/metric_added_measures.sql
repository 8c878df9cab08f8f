-- uses: metric_facts
SELECT market, month, count(*) AS delivery_rows, count(DISTINCT line_item) AS active_line_items,
       min(impressions) AS min_impressions, max(impressions) AS max_impressions,
       round((sum(impressions) * 1000 // count(impressions))::DECIMAL(28,0) * 0.001, 2)::DECIMAL(38,2)
           AS mean_impressions,
       round((sum(clicks) * 100000 // nullif(sum(impressions), 0))::DECIMAL(28,0) * 0.00001, 4)
           ::DECIMAL(38,4) AS click_rate,
       round(sum(net_revenue) - sum(media_cost), 2) AS margin
FROM metric_facts
WHERE source = 'delivery'
GROUP BY ALL
