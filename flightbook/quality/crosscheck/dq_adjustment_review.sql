-- uses: fct_delivery_daily
WITH adjusted AS (
    SELECT campaign_id, billing_month, count(*) AS adjustment_rows,
           sum(adjustment_usd) AS adjustments_usd,
           coalesce(sum(adjustment_usd) FILTER (copy > 1), 0) AS repeated_usd, max(copy) AS copies
    FROM (
        SELECT *, row_number() OVER (PARTITION BY campaign_id, billing_month, adjustment_usd, reason)
                      AS copy
        FROM billing_adjustments
    )
    GROUP BY ALL
),
earned AS (
    SELECT campaign_id, reporting_month AS billing_month, coalesce(sum(net_revenue_usd), 0) AS net
    FROM fct_delivery_daily
    GROUP BY ALL
)
SELECT adjusted.* EXCLUDE (copies), round(net, 2) AS net_revenue_usd,
       CASE
           WHEN advertiser_id IS NULL THEN 'unknown_campaign'
           WHEN billing_month NOT SIMILAR TO '\d{4}-\d\d' THEN 'malformed_month'
           WHEN copies > 1 THEN 'repeated_entry'
           WHEN net IS NULL THEN 'no_delivery'
           WHEN adjustments_usd < 0 AND net + adjustments_usd < 0 THEN 'credit_exceeds_revenue'
       END AS finding
FROM adjusted
LEFT JOIN earned USING (campaign_id, billing_month)
LEFT JOIN campaigns USING (campaign_id)
WHERE finding IS NOT NULL
