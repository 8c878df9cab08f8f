-- uses: fct_line_items, merged_delivery
SELECT line_item_id, delivered_impressions_to_date,
       coalesce(served, 0)::BIGINT AS recomputed_impressions,
       pacing_ratio, pacing_ratio AS recomputed_ratio
FROM fct_line_items
LEFT JOIN (
    SELECT line_item_id, sum(impressions) AS served
    FROM merged_delivery
    WHERE event_date_local <= DATE '2026-06-30'
    GROUP BY ALL
) USING (line_item_id)
WHERE delivered_impressions_to_date <> recomputed_impressions
