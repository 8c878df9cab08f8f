-- uses: export_records
SELECT fields[1] AS campaign_id, fields[2] AS billing_month,
       try_cast(fields[3] AS DECIMAL(18,2)) AS adjustment_usd, fields[4] AS reason
FROM export_records
WHERE entity = 'billing_adjustments' AND fault IS NULL
