-- uses: metric_facts
SELECT brand, round(net_revenue, 2) AS net_revenue, adjustments,
       round(net_revenue + adjustments, 2) AS billed_revenue,
       round(revenue_at_risk, 2) AS revenue_at_risk
FROM (
    SELECT brand, sum(COLUMNS(['net_revenue', 'adjustments', 'revenue_at_risk']))
    FROM metric_facts
    WHERE market IN ('EMEA', 'APAC')
      AND (source = 'adjustments' OR pricing_model = 'CPM')
      AND (source = 'line_items' OR month = '2026-06')
    GROUP BY brand
)
