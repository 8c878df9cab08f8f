-- uses: export_records
SELECT fields[1] AS advertiser_id, fields[2] AS advertiser_name, fields[3] AS parent_advertiser_id
FROM export_records
WHERE entity = 'advertisers' AND fault IS NULL
