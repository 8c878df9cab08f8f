-- uses: export_records
SELECT fields[1] AS line_item_id, fields[2] AS campaign_id, fields[3] AS pricing_model,
       try_cast(fields[4] AS DECIMAL(18,4)) AS rate,
       try_cast(fields[5] AS BIGINT) AS contracted_impressions,
       try_cast(fields[6] AS DECIMAL(18,4)) AS discount_pct,
       try_cast(fields[7] AS DATE) AS flight_start, try_cast(fields[8] AS DATE) AS flight_end
FROM export_records
WHERE entity = 'line_items' AND fault IS NULL
