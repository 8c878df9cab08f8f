-- uses: labelled_facts
SELECT round(coalesce(COLUMNS(*), 0), 2)
FROM (
    SELECT sum(gross_revenue) AS gross_revenue_usd, sum(discounts) AS discount_usd,
           sum(net_revenue) AS net_revenue_usd,
           sum(net_revenue) FILTER (campaign_id IS NOT NULL) AS attributed_usd,
           sum(net_revenue) FILTER (campaign_id IS NULL) AS unattributed_usd,
           sum(adjustments) AS adjustments_usd,
           sum(coalesce(net_revenue, 0) + adjustments) FILTER (campaign_id IS NOT NULL)
               AS billed_revenue_usd
    FROM labelled_facts
)
