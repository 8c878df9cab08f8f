-- uses: source_dimensions, measure_sources, plan_filters
WITH asked AS (
    SELECT plan_id,
           ['brand', 'advertiser', 'campaign', 'market', 'line_item', 'pricing_model', 'reason', 'day',
               'month'] AS declared,
           list_distinct(coalesce(dimensions, [])) AS named,
           [d FOR d IN declared IF d IN named AND NOT (d = 'advertiser' AND 'brand' IN named)] AS split,
           [d FOR d IN split IF d IN ('brand', 'advertiser', 'campaign', 'line_item')][-1] AS subject,
           list_distinct(coalesce(measures, [])) AS chosen,
           chosen || if('billed_revenue' IN chosen, ['net_revenue', 'adjustments'], [])
               || if('pacing_ratio' IN chosen, ['impressions_to_date', 'expected_impressions'], [])
               AS wanted
    FROM metric_plans
),
kept AS (
    SELECT plan_id, list(measure) AS bases,
           list_reduce(list(carried), lambda a, b: list_intersect(a, b)) AS shared
    FROM asked, measure_sources JOIN source_dimensions USING (source)
    WHERE measure IN wanted AND (subject IS NULL OR subject IN carried)
    GROUP BY plan_id
),
filtered AS (
    SELECT plan_id, list(dimension) AS filtered FROM plan_filters WHERE len(allowed) > 0 GROUP BY ALL
),
accepted AS (
    SELECT plan_id, [d FOR d IN split IF d IN shared] AS dimensions,
           list_sort(bases
               || if('billed_revenue' IN chosen AND 'adjustments' IN bases, ['billed_revenue'], [])
               || if('pacing_ratio' IN chosen, ['pacing_ratio'], [])) AS measures,
           [d FOR d IN declared IF d IN filtered] AS filters
    FROM asked
    JOIN kept USING (plan_id)
    LEFT JOIN filtered USING (plan_id)
    WHERE list_has_all(declared, named || coalesce(filtered, []))
)
SELECT plan_id, a.plan_id IS NOT NULL AS accepted,
       array_to_string(a.dimensions, ',') AS dimensions,
       array_to_string(a.measures, ',') AS measures,
       array_to_string(a.filters, ',') AS filters
FROM metric_plans
LEFT JOIN accepted a USING (plan_id)
