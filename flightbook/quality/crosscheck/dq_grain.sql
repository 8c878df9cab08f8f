SELECT line_item_id, event_date_local, count(*) AS row_count
FROM (SELECT DISTINCT * FROM delivery_daily)
GROUP BY ALL
HAVING row_count > 1
