FROM (FROM line_items UNION ALL BY NAME FROM line_item_updates)
QUALIFY row_number() OVER (
    PARTITION BY line_item_id ORDER BY received_at DESC NULLS LAST, update_id DESC
) = 1
