-- uses: metric_facts
SELECT brand, campaign, round(net_revenue, 2) AS net_revenue, adjustments,
       round(net_revenue + adjustments, 2) AS billed_revenue,
       round(revenue_at_risk, 2) AS revenue_at_risk
FROM (
    SELECT brand, campaign, sum(COLUMNS(['net_revenue', 'adjustments', 'revenue_at_risk']))
    FROM metric_facts
    GROUP BY brand, campaign
)
