-- uses: metric_facts
SELECT brand, sum(media_cost) AS media_cost
FROM metric_facts
WHERE source = 'delivery'
GROUP BY brand
ORDER BY 2 DESC NULLS LAST, brand
LIMIT 10
