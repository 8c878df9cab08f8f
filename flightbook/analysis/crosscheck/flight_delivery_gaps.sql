-- uses: due_days
SELECT line_item_id, pricing_model, min(event_date_local) AS gap_start,
       max(event_date_local) AS gap_end, count(*) AS gap_days
FROM (
    SELECT *, event_date_local - rank() OVER (PARTITION BY line_item_id ORDER BY event_date_local)::INT
                  AS run
    FROM due_days ANTI JOIN delivery_daily USING (line_item_id, event_date_local)
)
GROUP BY line_item_id, pricing_model, run
