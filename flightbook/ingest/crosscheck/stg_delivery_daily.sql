-- uses: export_records
SELECT fields[1] AS line_item_id, try_cast(fields[2] AS DATE) AS event_date_local,
       try_cast(fields[3] AS BIGINT) AS impressions, try_cast(fields[4] AS BIGINT) AS clicks,
       try_cast(fields[5] AS DECIMAL(18,2)) AS media_cost_usd, fields[6] AS billing_month
FROM export_records
WHERE entity = 'delivery_daily' AND fault IS NULL
