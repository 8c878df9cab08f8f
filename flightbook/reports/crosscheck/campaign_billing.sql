-- uses: labelled_facts
SELECT campaign_id, month AS reporting_month,
       round(coalesce(sum(net_revenue), 0), 2) AS net_revenue_usd,
       coalesce(sum(adjustments), 0) AS adjustments_usd,
       round(sum(coalesce(net_revenue, 0) + adjustments), 2) AS billed_revenue_usd
FROM labelled_facts
WHERE source <> 'line_items' AND campaign_id IS NOT NULL
GROUP BY ALL
