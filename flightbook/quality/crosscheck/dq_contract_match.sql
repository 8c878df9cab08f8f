-- uses: fct_line_items, line_item_upsert
SELECT line_item_id, f.contracted_impressions AS fact_contracted_impressions,
       d.contracted_impressions AS dimension_contracted_impressions
FROM fct_line_items f
JOIN line_item_upsert d USING (line_item_id)
WHERE fact_contracted_impressions IS DISTINCT FROM dimension_contracted_impressions
