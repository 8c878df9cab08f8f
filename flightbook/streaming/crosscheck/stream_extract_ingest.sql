-- uses: stg_delivery_daily
SELECT event_date_local, count(*) AS records, count(DISTINCT line_item_id) AS line_items,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(media_cost_usd) AS media_cost_usd
FROM stg_delivery_daily
GROUP BY ALL
