-- uses: daily_volumes, dim_line_items
WITH running AS (
    SELECT line_item_id, rate, discount_rate, flight_end - DATE '2026-06-30' AS days_left,
           greatest(flight_start, DATE '2026-06-24') AS recent_start,
           contracted_impressions - coalesce(sum(impressions), 0)::BIGINT AS impressions_owed,
           coalesce(sum(impressions) FILTER (
               event_date_local >= flight_start AND event_date_local >= DATE '2026-06-24'), 0) AS recent
    FROM dim_line_items
    LEFT JOIN (FROM daily_volumes WHERE event_date_local <= DATE '2026-06-30') USING (line_item_id)
    WHERE pricing_model = 'CPM' AND DATE '2026-06-30' BETWEEN flight_start AND flight_end - 1
    GROUP BY line_item_id, rate, discount_rate, flight_start, flight_end, contracted_impressions
)
SELECT line_item_id, days_left, impressions_owed,
       ceil(impressions_owed / days_left)::BIGINT AS needed_per_day,
       floor(greatest(recent, 0) / (DATE '2026-07-01' - recent_start))::BIGINT AS recent_per_day,
       greatest(impressions_owed
           - greatest(recent, 0) * days_left // (DATE '2026-07-01' - recent_start), 0)::BIGINT
           AS projected_shortfall,
       round(projected_shortfall * 0.001 * rate * (1 - coalesce(discount_rate, 0)), 2)
           AS projected_loss_usd
FROM running
WHERE impressions_owed > 0
