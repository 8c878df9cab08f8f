-- uses: fct_delivery_daily
WITH sums AS (
    SELECT campaign_id, reporting_month, count(*) FILTER (valid) AS valid_rows,
           count(*) - valid_rows AS excluded_rows,
           coalesce(sum(COLUMNS(['impressions', 'clicks', 'media_cost_usd'])) FILTER (valid), 0)
    FROM (
        SELECT *, impressions > 0 AND clicks >= 0 AND clicks <= impressions
                      AND media_cost_usd IS NOT NULL AS valid
        FROM fct_delivery_daily
    )
    GROUP BY campaign_id, reporting_month
)
SELECT * REPLACE (impressions::BIGINT AS impressions, clicks::BIGINT AS clicks),
       round((clicks * 10000000 // nullif(impressions, 0))::DECIMAL(28,0) * 0.0000001, 6)::DECIMAL(18,6)
           AS click_rate,
       round(((media_cost_usd * 100000000)::HUGEINT // nullif(impressions, 0))::DECIMAL(28,0)
           * 0.00001, 4)::DECIMAL(18,4) AS cost_per_thousand_usd
FROM sums
