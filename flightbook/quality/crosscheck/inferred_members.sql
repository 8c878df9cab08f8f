SELECT line_item_id, count(*) AS delivery_rows, min(event_date_local) AS first_date,
       max(event_date_local) AS last_date, sum(impressions)::BIGINT AS impressions,
       sum(media_cost_usd) AS media_cost_usd
FROM (SELECT DISTINCT * FROM delivery_daily)
WHERE line_item_id NOT IN (SELECT line_item_id FROM line_items)
GROUP BY ALL
