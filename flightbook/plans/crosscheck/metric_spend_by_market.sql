-- uses: metric_facts
SELECT market, sum(media_cost) AS media_cost FROM metric_facts WHERE source = 'delivery' GROUP BY ALL
