-- uses: fct_delivery_daily, delivery_feed_merge, current_terms
WITH line_items AS (FROM current_terms),
delivery_daily AS (FROM merged_delivery),
versions(campaign_id, reporting_month, a, b, c) AS (
    SELECT campaign_id, reporting_month, coalesce(net_revenue_usd, 0), 0, 0 FROM fct_delivery_daily
    UNION ALL
    SELECT campaign_id, reporting_month, 0, coalesce(net_revenue_usd, 0), 0 FROM delivery_feed_merge
    UNION ALL
    SELECT campaign_id, reporting_month, 0, 0, coalesce(net_revenue_usd, 0) FROM <<fct_delivery_daily>>
)
SELECT campaign_id, reporting_month, sum(a) AS reported_usd, sum(b - a) AS delivery_change_usd,
       sum(c - b) AS terms_change_usd, sum(c) AS restated_usd
FROM versions
WHERE reporting_month <= '2026-06'
GROUP BY ALL
HAVING delivery_change_usd <> 0 OR terms_change_usd <> 0
