SELECT event_date_local::VARCHAR AS day, sum(impressions)::BIGINT AS impressions
FROM (SELECT DISTINCT * FROM delivery_daily)
GROUP BY ALL
