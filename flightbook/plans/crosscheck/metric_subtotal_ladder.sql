-- uses: metric_facts
WITH sums AS (
    SELECT brand, market, month, bit_count(grouping(brand, market, month))::INT AS total_level,
           sum(net_revenue) AS net, sum(adjustments) AS adjusted
    FROM metric_facts
    WHERE source <> 'line_items'
    GROUP BY ROLLUP (brand, market, month)
    HAVING count(*) > 0
)
SELECT if(total_level > 2, 'ALL', brand) AS brand, if(total_level > 1, 'ALL', market) AS market,
       if(total_level > 0, 'ALL', month) AS month, total_level, round(net, 2) AS net_revenue,
       adjusted AS adjustments, round(net + adjusted, 2) AS billed_revenue
FROM sums
