-- uses: current_terms, dim_line_items
WITH line_items AS (FROM current_terms)
SELECT now.*, update_id,
       CASE
           WHEN update_id IS NULL THEN 'kept'
           WHEN was.is_unmapped THEN 'resolved'
           WHEN NOT was.is_unmapped THEN 'updated'
           ELSE 'inserted'
       END AS change
FROM <<dim_line_items>> now
LEFT JOIN current_terms USING (line_item_id)
LEFT JOIN dim_line_items was USING (line_item_id)
