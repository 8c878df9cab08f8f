SELECT DISTINCT * EXCLUDE (message_id, received_at), received_at
FROM delivery_feed
QUALIFY received_at = max(received_at) OVER (PARTITION BY line_item_id, event_date_local)
