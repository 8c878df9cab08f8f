-- uses: fct_delivery_daily
SELECT line_item_id, reporting_month, round(sum(gross_revenue_usd), 2) AS recognised_usd,
       round(any_value(rate), 2) AS contracted_rate_usd
FROM fct_delivery_daily
JOIN line_items USING (line_item_id)
WHERE pricing_model = 'FLAT_FEE'
GROUP BY ALL
HAVING recognised_usd <> contracted_rate_usd
