-- uses: export_records
SELECT fields[1] AS campaign_id, fields[2] AS advertiser_id, fields[3] AS campaign_name,
       fields[4] AS market, fields[5] AS timezone,
       try_cast(fields[6] AS DATE) AS start_date, try_cast(fields[7] AS DATE) AS end_date
FROM export_records
WHERE entity = 'campaigns' AND fault IS NULL
