-- uses: mart_values, mart_keys
WITH edges AS (
    SELECT model, unnest(keys) || '_key' AS column_name FROM (VALUES
        ('dim_advertisers', ['parent_advertiser']),
        ('dim_campaigns', ['advertiser']),
        ('dim_line_items', ['campaign', 'advertiser', 'parent_advertiser']),
        ('fct_billing_adjustments', ['campaign', 'advertiser', 'parent_advertiser']),
        ('fct_delivery_daily', ['line_item', 'campaign', 'advertiser', 'parent_advertiser']),
        ('fct_line_items', ['line_item', 'campaign', 'advertiser', 'parent_advertiser'])
    ) referring(model, keys)
)
SELECT e.model, e.column_name, owner AS target,
       coalesce(sum(used.n), 0)::BIGINT AS checked_rows,
       coalesce(sum(used.n) FILTER (owned.n IS NULL), 0)::BIGINT AS failures,
       count(used.n) - count(owned.n) AS missing_keys,
       if(failures > 0, 'fail', 'pass') AS status
FROM edges e
JOIN mart_keys k ON k.column_name = e.column_name
LEFT JOIN mart_values used
    ON used.model = e.model AND used.column_name = e.column_name AND used.value IS NOT NULL
LEFT JOIN mart_values owned
    ON owned.model = owner AND owned.column_name = e.column_name AND owned.value = used.value
GROUP BY e.model, e.column_name, owner
