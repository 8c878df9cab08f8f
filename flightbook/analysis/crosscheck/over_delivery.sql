-- uses: daily_volumes, dim_line_items
WITH running AS (
    SELECT *, sum(impressions) OVER (PARTITION BY line_item_id ORDER BY event_date_local) AS served
    FROM daily_volumes
    WHERE event_date_local <= DATE '2026-06-30'
)
SELECT line_item_id, contracted_impressions, sum(impressions)::BIGINT AS delivered_impressions,
       delivered_impressions - contracted_impressions AS excess_impressions,
       min(event_date_local) FILTER (served > contracted_impressions) AS first_over_date,
       round(excess_impressions * 0.001 * rate * (1 - coalesce(discount_rate, 0)), 2) AS excess_value_usd
FROM running
JOIN dim_line_items USING (line_item_id)
WHERE pricing_model = 'CPM' AND contracted_impressions > 0
GROUP BY line_item_id, contracted_impressions, rate, discount_rate
HAVING excess_impressions > 0
