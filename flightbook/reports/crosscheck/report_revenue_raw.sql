WITH monthly(line_item_id, month, gross) AS (
    SELECT line_item_id, left(event_date_local::VARCHAR, 7), sum(round(impressions * rate * 0.001, 6))
    FROM (SELECT DISTINCT * FROM delivery_daily)
    JOIN line_items USING (line_item_id)
    WHERE pricing_model = 'CPM'
    GROUP BY ALL
    UNION ALL
    SELECT line_item_id,
           left(unnest(generate_series(date_trunc('month', flight_start), flight_end::TIMESTAMP,
               INTERVAL 1 MONTH))::VARCHAR, 7),
           rate
    FROM line_items
    WHERE pricing_model = 'FLAT_FEE'
),
amounts(campaign_id, month, gross, discount, adjustment) AS (
    SELECT campaign_id, month, gross,
           round(gross * if(discount_pct > 1, discount_pct * 0.01, coalesce(discount_pct, 0)), 6), 0
    FROM monthly JOIN line_items USING (line_item_id)
    UNION ALL SELECT campaign_id, billing_month, 0, 0, adjustment_usd FROM billing_adjustments
),
entries AS (
    SELECT coalesce(p.advertiser_name, 'UNATTRIBUTED (line item has no campaign)') AS name, amounts.*
    FROM amounts
    LEFT JOIN campaigns USING (campaign_id)
    LEFT JOIN advertisers a USING (advertiser_id)
    LEFT JOIN advertisers p ON p.advertiser_id = a.parent_advertiser_id
)
FROM <<quarter_statement>>
