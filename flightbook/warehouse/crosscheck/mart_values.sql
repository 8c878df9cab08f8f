-- uses: dim_parent_advertisers, dim_advertisers, dim_campaigns, dim_line_items
-- uses: fct_delivery_daily, fct_line_items, fct_billing_adjustments
-- How often each value occurs in each column of each mart.
WITH records AS (
    SELECT 'dim_parent_advertisers' AS model, to_json(t) AS record FROM dim_parent_advertisers t
    UNION ALL SELECT 'dim_advertisers', to_json(t) FROM dim_advertisers t
    UNION ALL SELECT 'dim_campaigns', to_json(t) FROM dim_campaigns t
    UNION ALL SELECT 'dim_line_items', to_json(t) FROM dim_line_items t
    UNION ALL SELECT 'fct_delivery_daily', to_json(t) FROM fct_delivery_daily t
    UNION ALL SELECT 'fct_line_items', to_json(t) FROM fct_line_items t
    UNION ALL SELECT 'fct_billing_adjustments', to_json(t) FROM fct_billing_adjustments t
)
SELECT model, cell.key AS column_name, cell.value AS value, count(*) AS n
FROM (SELECT model, unnest(map_entries(record::MAP(VARCHAR, VARCHAR))) AS cell FROM records)
GROUP BY ALL
