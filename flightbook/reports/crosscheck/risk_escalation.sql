-- uses: fct_line_items
SELECT line_item_id, parent_advertiser_id,
       CASE
           WHEN parent_advertiser_id IS NULL THEN 'fix_mapping'
           WHEN flight_end <= DATE '2026-06-30' THEN 'escalate'
           WHEN shortfall_to_date_impressions > 0 THEN 'watch'
           ELSE 'on_track'
       END AS action,
       pacing_ratio, revenue_at_risk_usd,
       row_number() OVER (
           queue ORDER BY revenue_at_risk_usd DESC, pacing_ratio NULLS LAST, line_item_id
       ) AS queue_rank,
       sum(revenue_at_risk_usd) OVER queue AS queue_risk_usd
FROM fct_line_items
JOIN line_items USING (line_item_id)
WHERE pricing_model = 'CPM' AND revenue_at_risk_usd > 0
WINDOW queue AS (PARTITION BY parent_advertiser_id, action)
