-- uses: fct_delivery_daily
WITH booked AS (
    SELECT campaign_id, reporting_month, coalesce(net_revenue_usd, 0) AS net,
           if(billing_month SIMILAR TO '\d{4}-\d\d', billing_month, reporting_month) AS booked_month,
           if(booked_month = reporting_month, 0, net) AS moved
    FROM fct_delivery_daily
),
sides(campaign_id, month, recognised_usd, moved_out_usd, moved_in_usd, booked_usd) AS (
    SELECT campaign_id, reporting_month, net, moved, 0, 0 FROM booked
    UNION ALL SELECT campaign_id, booked_month, 0, 0, moved, net FROM booked
)
SELECT campaign_id, month, sum(COLUMNS('_usd$')) FROM sides GROUP BY ALL
