SELECT line_item_id, event_date_local, sum(impressions)::BIGINT AS impressions
FROM (SELECT DISTINCT * FROM delivery_daily)
WHERE impressions IS NOT NULL
GROUP BY ALL
