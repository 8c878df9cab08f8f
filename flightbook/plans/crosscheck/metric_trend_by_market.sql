-- uses: metric_facts
SELECT market, day, round(sum(net_revenue), 2) AS net_revenue
FROM metric_facts
WHERE source = 'delivery'
GROUP BY ALL
