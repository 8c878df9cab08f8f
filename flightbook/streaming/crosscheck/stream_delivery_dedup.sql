SELECT * EXCLUDE (message_id, received_at) FROM delivery_feed EXCEPT FROM delivery_daily
