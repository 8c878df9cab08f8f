-- uses: dim_line_items, fct_delivery_daily, fct_line_items
-- Every row of the marts that the feeds can change, as text.
SELECT 'dim_line_items' AS table_name, to_json(mart)::VARCHAR AS contents FROM dim_line_items mart
UNION ALL SELECT 'fct_delivery_daily', to_json(mart)::VARCHAR FROM fct_delivery_daily mart
UNION ALL SELECT 'fct_line_items', to_json(mart)::VARCHAR FROM fct_line_items mart
