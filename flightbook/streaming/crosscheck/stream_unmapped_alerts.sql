SELECT line_item_id, count(DISTINCT message_id) AS overdue_messages,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at, mapped_at
FROM delivery_feed
ANTI JOIN line_items USING (line_item_id)
LEFT JOIN (SELECT line_item_id, min(received_at) AS mapped_at FROM line_item_updates GROUP BY ALL)
    USING (line_item_id)
WHERE mapped_at IS NULL OR mapped_at > received_at + INTERVAL 24 HOURS
GROUP BY ALL
