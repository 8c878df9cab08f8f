-- uses: warehouse_test, dq_relationships
WITH RECURSIVE reads(model, source) AS (
    SELECT model, unnest(sources) FROM (VALUES
        ('int_parent_advertisers', ['advertisers']),
        ('int_advertisers_with_parent', ['advertisers', 'int_parent_advertisers']),
        ('int_delivery_daily_deduplicated', ['delivery_daily']),
        ('int_line_items_normalized', ['int_delivery_daily_deduplicated', 'line_items', 'campaigns',
            'int_advertisers_with_parent']),
        ('int_delivery_daily_revenue', ['int_line_items_normalized']),
        ('int_line_items_pacing', ['int_line_items_normalized']),
        ('int_billing_adjustments_attributed', ['billing_adjustments', 'campaigns',
            'int_advertisers_with_parent']),
        ('dim_campaigns', ['campaigns']),
        ('dim_parent_advertisers', ['int_parent_advertisers']),
        ('dim_advertisers', ['int_advertisers_with_parent']),
        ('dim_line_items', ['int_line_items_normalized']),
        ('fct_delivery_daily', ['int_delivery_daily_revenue']),
        ('fct_line_items', ['int_line_items_pacing']),
        ('fct_billing_adjustments', ['int_billing_adjustments_attributed'])
    ) graph(model, sources)
),
skipped(model) AS (
    SELECT model FROM reads WHERE source IN (SELECT model FROM warehouse_test WHERE status = 'fail')
    UNION
    SELECT reads.model FROM reads JOIN skipped ON skipped.model = reads.source
),
counted AS (
    SELECT model, model IN (FROM skipped) AS is_skipped,
           count(*) FILTER (t.status = 'fail' AND coalesce(target, '') NOT IN (FROM skipped)) AS failed
    FROM warehouse_test t
    LEFT JOIN (SELECT *, 'relationships' AS test FROM dq_relationships) USING (model, column_name, test)
    GROUP BY model
)
SELECT model, if(is_skipped, 'skipped', if(failed > 0, 'failed', 'passed')) AS status,
       if(is_skipped, NULL, failed) AS failed_tests
FROM counted
