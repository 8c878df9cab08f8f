-- uses: metric_facts, source_dimensions
SELECT source, dimension, label, count(*) AS row_count
FROM (FROM metric_facts JOIN source_dimensions USING (source))
UNPIVOT INCLUDE NULLS (label FOR dimension IN (
    brand, advertiser, campaign, market, line_item, pricing_model, reason, day, month
))
WHERE dimension IN carried
GROUP BY ALL
