-- uses: fct_delivery_daily, dim_parent_advertisers
WITH earned AS (
    SELECT line_item_id, parent_advertiser_id, date_trunc('month', event_date_local) AS first_day,
           sum(net_revenue_usd) AS net
    FROM fct_delivery_daily
    WHERE net_revenue_usd IS NOT NULL
    GROUP BY ALL
),
a_month_later AS (
    SELECT line_item_id, parent_advertiser_id AS earlier_parent,
           first_day + INTERVAL 1 MONTH AS first_day, net AS earlier
    FROM earned
)
SELECT coalesce(parent_advertiser_name, 'UNATTRIBUTED (line item has no campaign)') AS brand,
       strftime(first_day, '%Y-%m') AS reporting_month,
       round(sum(coalesce(earlier, 0)), 2) AS previous_usd,
       round(sum(if(earlier IS NULL, net, 0)), 2) AS started_usd,
       round(sum(if(net > earlier, net - earlier, 0)), 2) AS grown_usd,
       round(sum(if(net < earlier, net - earlier, 0)), 2) AS shrunk_usd,
       round(sum(if(net IS NULL, -earlier, 0)), 2) AS ended_usd,
       round(sum(coalesce(net, 0)), 2) AS net_revenue_usd
FROM earned
FULL JOIN a_month_later USING (line_item_id, first_day)
LEFT JOIN dim_parent_advertisers AS brands
    ON brands.parent_advertiser_id = coalesce(earned.parent_advertiser_id, earlier_parent)
WHERE first_day <= DATE '2026-06-30'
GROUP BY ALL
