-- uses: fct_delivery_daily, delivery_dedup
SELECT reporting_month, round(sum(net_revenue_usd), 2) AS net_revenue_usd,
       round(sum(net_revenue_usd * copies), 2) AS net_with_repeats_usd,
       round(sum(gross_revenue_usd
           - round(gross_revenue_usd::DECIMAL(28,6) * coalesce(discount_pct, 0), 6)), 2)
           AS net_literal_discount_usd,
       round(sum(net_revenue_usd * if(pricing_model = 'CPM' AND f.impressions < 0, 0, 1)), 2)
           AS net_clamped_usd
FROM fct_delivery_daily f
JOIN delivery_dedup d
    ON (f.line_item_id, f.event_date_local, f.impressions, f.clicks, f.media_cost_usd, f.billing_month)
    IS NOT DISTINCT FROM
       (d.line_item_id, d.event_date_local, d.impressions, d.clicks, d.media_cost_usd, d.billing_month)
LEFT JOIN line_items l ON l.line_item_id = f.line_item_id
GROUP BY ALL
