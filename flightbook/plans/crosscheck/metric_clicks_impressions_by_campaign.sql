-- uses: metric_facts
SELECT campaign, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
FROM metric_facts
WHERE source = 'delivery'
GROUP BY ALL
