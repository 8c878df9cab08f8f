WITH messages AS (
    SELECT *, timezone('UTC', received_at) AS utc, count(*) AS copies FROM delivery_feed GROUP BY ALL
)
SELECT timezone('UTC', date_trunc('hour', utc)) AS hour_start, count(*) AS messages,
       sum(copies - 1)::BIGINT AS redeliveries,
       count(*) FILTER (utc::DATE > event_date_local + 2) AS late,
       count(*) FILTER (impressions < 0) AS negative_impressions,
       count(*) FILTER (clicks > impressions) AS clicks_over_impressions,
       count(*) FILTER (billing_month <> left(event_date_local::VARCHAR, 7)) AS month_drift,
       count(*) FILTER (line_item_id NOT IN (SELECT line_item_id FROM line_items)) AS unmapped
FROM messages
GROUP BY hour_start
