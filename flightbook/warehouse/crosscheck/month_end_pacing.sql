-- uses: dim_line_items
-- Pacing at the thirteen month ends from July 2025 to July 2026.
WITH dated AS (
    SELECT dim_line_items.*, last_day(DATE '2025-07-01' + to_months(n::INT)) AS pacing_as_of_date
    FROM dim_line_items, range(13) months(n)
),
served AS (
    SELECT line_item_id, pacing_as_of_date, sum(impressions) AS served
    FROM dated
    JOIN (SELECT DISTINCT * FROM delivery_daily) USING (line_item_id)
    WHERE event_date_local <= pacing_as_of_date
    GROUP BY ALL
)
SELECT dated.*,
       greatest(least(pacing_as_of_date, flight_end) - flight_start + 1, 0) AS elapsed_days,
       least(round((elapsed_days * 100000000000 // nullif(flight_days, 0)) * 0.00000000001, 10), 1)
           ::DECIMAL(18,10) AS elapsed_share,
       round(contracted_impressions * elapsed_share)::BIGINT AS expected_impressions_to_date,
       coalesce(served, 0)::BIGINT AS delivered_impressions_to_date,
       round((coalesce(served, 0) * 10000000 // nullif(expected_impressions_to_date, 0))
           ::DECIMAL(28,0) * 0.0000001, 6)::DECIMAL(18,6) AS pacing_ratio,
       if(delivered_impressions_to_date > expected_impressions_to_date, 0,
           expected_impressions_to_date - delivered_impressions_to_date)
           AS shortfall_to_date_impressions,
       if(delivered_impressions_to_date > contracted_impressions, 0,
           contracted_impressions - delivered_impressions_to_date)
           AS shortfall_full_contract_impressions,
       round(shortfall_full_contract_impressions * 0.001 * rate * (1 - coalesce(discount_rate, 0)), 6)
           ::DECIMAL(18,6) AS revenue_at_risk_usd
FROM dated
LEFT JOIN served USING (line_item_id, pacing_as_of_date)
