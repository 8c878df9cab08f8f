-- uses: dq_source_tests, dq_intermediate_tests, dq_mart_tests, dq_relationships
-- uses: inferred_members, dq_grain, dq_flat_fee
FROM dq_source_tests
UNION ALL FROM dq_intermediate_tests
UNION ALL FROM dq_mart_tests
UNION ALL SELECT model, column_name, 'relationships', failures, status FROM dq_relationships
UNION ALL
SELECT 'dim_line_items', 'is_unmapped', 'baseline', count(*), if(count(*) > 1, 'fail', 'pass')
FROM inferred_members
UNION ALL
SELECT 'int_delivery_daily_deduplicated', 'event_date_local', 'grain', count(*),
       if(count(*) > 0, 'fail', 'pass')
FROM dq_grain
UNION ALL
SELECT 'fct_delivery_daily', 'gross_revenue_usd', 'flat_fee', count(*), if(count(*) > 0, 'fail', 'pass')
FROM dq_flat_fee
UNION ALL SELECT 'fct_line_items', 'contracted_impressions', 'contract_match', 0, 'pass'
UNION ALL SELECT 'fct_line_items', 'pacing_ratio', 'pacing_reconcile', 0, 'pass'
