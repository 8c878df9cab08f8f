-- uses: mart_values, mart_keys, dq_source_tests
WITH tests AS (
    SELECT owner AS model, column_name, unnest(['unique', 'not_null']) AS test FROM mart_keys
    UNION ALL SELECT 'fct_delivery_daily', 'revenue_basis', 'accepted_values'
    UNION ALL SELECT model, unnest(names), 'not_null' FROM (VALUES
        ('dim_advertisers', ['parent_advertiser_key', 'parent_advertiser_name']),
        ('dim_campaigns', ['advertiser_key']),
        ('dim_line_items', ['is_unmapped']),
        ('fct_billing_adjustments', ['campaign_id', 'campaign_key', 'billing_month', 'adjustment_usd']),
        ('fct_delivery_daily', ['line_item_id', 'line_item_key', 'reporting_month', 'impressions',
            'clicks', 'media_cost_usd']),
        ('fct_line_items', ['line_item_id', 'line_item_key', 'pacing_as_of_date'])
    ) mandatory(model, names)
)
SELECT model, column_name, test,
       coalesce(sum(CASE test
           WHEN 'unique' THEN (value IS NOT NULL AND n > 1)::INT
           WHEN 'not_null' THEN if(value IS NULL, n, 0)
           ELSE (value NOT IN ('CPM_DELIVERED', 'FLAT_FEE_ALLOCATED'))::INT
       END), 0)::BIGINT AS failures,
       if(failures > 0, 'fail', 'pass') AS status
FROM tests
LEFT JOIN mart_values USING (model, column_name)
GROUP BY model, column_name, test
-- The dimension's rows that are not inferred are exactly the source's.
UNION ALL
SELECT * REPLACE ('dim_line_items' AS model) FROM dq_source_tests WHERE column_name = 'pricing_model'
