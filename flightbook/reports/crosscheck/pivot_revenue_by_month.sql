-- uses: metric_facts
SELECT brand,
       round(sum(net_revenue) FILTER (month = '2026-01'), 2) AS net_2026_01,
       round(sum(net_revenue) FILTER (month = '2026-02'), 2) AS net_2026_02,
       round(sum(net_revenue) FILTER (month = '2026-03'), 2) AS net_2026_03,
       round(sum(net_revenue) FILTER (month = '2026-04'), 2) AS net_2026_04,
       round(sum(net_revenue) FILTER (month = '2026-05'), 2) AS net_2026_05,
       round(sum(net_revenue) FILTER (month = '2026-06'), 2) AS net_2026_06,
       round(sum(net_revenue), 2) AS net_total
FROM metric_facts
WHERE source = 'delivery' AND month BETWEEN '2026-01' AND '2026-06'
GROUP BY brand
