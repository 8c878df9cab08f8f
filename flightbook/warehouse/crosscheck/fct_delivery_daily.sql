-- uses: dim_line_items
-- DuckDB divides decimals as doubles, so gross is worked out in whole units of 1e-7 dollars.
WITH priced AS (
    SELECT * REPLACE (coalesce(discount_rate, 0) AS discount_rate),
           (rate * 10000)::HUGEINT AS rate_units,
           least(flight_end, last_day(event_date_local)) + 1
               - greatest(flight_start, date_trunc('month', event_date_local)::DATE) AS days,
           CASE pricing_model
               WHEN 'CPM' THEN impressions * rate_units
               WHEN 'FLAT_FEE' THEN rate_units * 1000 // nullif(days, 0)
           END AS gross_units,
           round(gross_units::DECIMAL(28,0) * 0.0000001, 6) AS gross
    FROM (SELECT DISTINCT * FROM delivery_daily)
    JOIN dim_line_items USING (line_item_id)
)
SELECT md5(line_item_id || '|' || event_date_local) AS delivery_key, line_item_id, line_item_key,
       event_date_local, campaign_id, campaign_key, advertiser_id, advertiser_key,
       parent_advertiser_id, parent_advertiser_key,
       left(event_date_local::VARCHAR, 7) AS reporting_month,
       impressions, clicks, media_cost_usd, billing_month,
       MAP {'CPM': 'CPM_DELIVERED', 'FLAT_FEE': 'FLAT_FEE_ALLOCATED'}[pricing_model] AS revenue_basis,
       gross::DECIMAL(18,6) AS gross_revenue_usd, discount_rate,
       round(gross * discount_rate, 6)::DECIMAL(18,6) AS discount_usd,
       (gross - discount_usd)::DECIMAL(18,6) AS net_revenue_usd
FROM priced
