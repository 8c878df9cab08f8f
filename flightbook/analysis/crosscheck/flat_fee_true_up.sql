-- uses: fct_delivery_daily, due_days
WITH due AS (
    SELECT DISTINCT line_item_id, left(event_date_local::VARCHAR, 7) AS reporting_month, rate AS fee
    FROM due_days
),
recognised AS (
    SELECT line_item_id, reporting_month, sum(gross_revenue_usd) AS shares
    FROM fct_delivery_daily
    WHERE reporting_month <= '2026-06'
    GROUP BY ALL
)
SELECT line_item_id, campaign_id, reporting_month,
       round(coalesce(fee, 0), 2)::DECIMAL(38,2) AS due_usd,
       round(coalesce(shares, 0), 2) AS recognised_usd, due_usd - recognised_usd AS true_up_usd
FROM due
FULL JOIN recognised USING (line_item_id, reporting_month)
JOIN line_items USING (line_item_id)
WHERE pricing_model = 'FLAT_FEE' AND due_usd <> recognised_usd
