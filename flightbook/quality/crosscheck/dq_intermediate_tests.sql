-- uses: mart_values
-- Each intermediate model has the same rows as a mart, in the columns that are tested.
WITH declared(model, mart, mandatory, key) AS (VALUES
    ('int_parent_advertisers', 'dim_parent_advertisers', [], 'parent_advertiser_id'),
    ('int_advertisers_with_parent', 'dim_advertisers',
        ['parent_advertiser_id', 'parent_advertiser_name'], 'advertiser_id'),
    ('int_delivery_daily_deduplicated', 'fct_delivery_daily', ['line_item_id', 'event_date_local'], NULL),
    ('int_line_items_normalized', 'dim_line_items', [], 'line_item_id'),
    ('int_line_items_pacing', 'fct_line_items', ['line_item_id', 'pacing_as_of_date'], NULL),
    ('int_delivery_daily_revenue', 'fct_delivery_daily',
        ['line_item_id', 'event_date_local', 'reporting_month', 'discount_rate'], NULL),
    ('int_billing_adjustments_attributed', 'fct_billing_adjustments',
        ['campaign_id', 'advertiser_id', 'parent_advertiser_id', 'billing_month', 'adjustment_usd'], NULL)
),
tests AS (
    SELECT model, mart, unnest(mandatory) AS column_name, 'not_null' AS test FROM declared
    UNION ALL
    SELECT model, mart, key, unnest(['not_null', 'unique']) FROM declared WHERE key IS NOT NULL
)
SELECT t.model, t.column_name, test,
       coalesce(sum(if(test = 'unique', (value IS NOT NULL AND n > 1)::INT, if(value IS NULL, n, 0))), 0)
           ::BIGINT AS failures,
       if(failures > 0, 'fail', 'pass') AS status
FROM tests t
LEFT JOIN mart_values v ON v.model = t.mart AND v.column_name = t.column_name
GROUP BY t.model, t.column_name, test
