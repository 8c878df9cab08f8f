-- uses: current_reports
FROM current_reports
UNION SELECT *, NULL FROM delivery_daily ANTI JOIN delivery_feed USING (line_item_id, event_date_local)
