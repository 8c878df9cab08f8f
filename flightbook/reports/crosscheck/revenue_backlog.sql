-- uses: dim_line_items, fct_line_items, dim_parent_advertisers
-- Counts the days ahead one by one. The as-of date is a month end, so every fee is a whole one.
WITH days_ahead AS (
    SELECT line_item_id, unnest(generate_series(
        greatest(flight_start, DATE '2026-07-01'), least(flight_end, DATE '2026-12-31'), INTERVAL 1 DAY
    )) AS day
    FROM dim_line_items
    WHERE pricing_model IN ('CPM', 'FLAT_FEE') AND flight_start <= flight_end
),
months AS (
    SELECT line_item_id, strftime(day, '%Y-%m') AS reporting_month, count(*) AS days
    FROM days_ahead
    GROUP BY ALL
),
scheduled AS (
    SELECT terms.parent_advertiser_id, reporting_month,
           shortfall_full_contract_impressions AS owed, coalesce(discount_rate, 0) AS discount,
           flight_end - greatest(flight_start, DATE '2026-07-01') + 1 AS days_left,
           sum(days) OVER (PARTITION BY line_item_id ORDER BY reporting_month) AS days_so_far,
           ((2 * owed * days_so_far + days_left) // (2 * days_left)
               - (2 * owed * (days_so_far - days) + days_left) // (2 * days_left))::BIGINT AS volume,
           if(pricing_model = 'FLAT_FEE', rate - round(rate::DECIMAL(28,4) * discount, 6), 0) AS fee,
           if(pricing_model = 'CPM', round(volume * 0.001 * rate * (1 - discount), 6), 0) AS served
    FROM months
    JOIN dim_line_items AS terms USING (line_item_id)
    JOIN fct_line_items USING (line_item_id)
)
SELECT coalesce(parent_advertiser_name, 'UNATTRIBUTED (line item has no campaign)') AS brand,
       reporting_month,
       round(coalesce(sum(fee), 0), 2) AS flat_fees_usd,
       round(coalesce(sum(served), 0), 2) AS impressions_usd,
       round(coalesce(sum(fee + served), 0), 2) AS backlog_usd
FROM scheduled
LEFT JOIN dim_parent_advertisers USING (parent_advertiser_id)
GROUP BY ALL
