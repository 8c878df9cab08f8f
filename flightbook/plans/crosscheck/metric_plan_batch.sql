-- uses: labelled_facts, metric_plan_resolve
WITH plans AS (
    SELECT plan_id, [d FOR d IN split(r.dimensions, ',') IF d <> ''] AS dimensions,
           split(r.measures, ',') AS measures, totals, order_by, row_limit,
           if(descending = false OR order_by = 'pacing_ratio', 1, -1) AS direction
    FROM metric_plan_resolve r
    JOIN metric_plans USING (plan_id)
    WHERE accepted
),
plan_sources AS (
    SELECT DISTINCT plan_id, source, dimensions, totals,
           (SELECT map(list(dimension), list(allowed)) FROM plan_filters f
            WHERE f.plan_id = plans.plan_id AND dimension IN carried AND len(allowed) > 0) AS kept
    FROM plans, measure_sources JOIN source_dimensions USING (source)
    WHERE measure IN measures
),
levels AS (
    SELECT *, dimensions[:len(dimensions) - total_level] AS grouped
    FROM plan_sources, range(if(totals, len(dimensions), 0) + 1) r(total_level)
),
sums AS (
    SELECT plan_id, total_level::INT AS total_level,
           [CASE WHEN l.key IN grouped THEN l.value WHEN l.key IN dimensions THEN 'ALL' END
            FOR l IN map_entries(MAP {
                'brand': coalesce(brand, 'UNATTRIBUTED (line item has no campaign)'),
                'advertiser': coalesce(advertiser, 'UNATTRIBUTED (line item has no campaign)'),
                'campaign': coalesce(campaign, 'UNATTRIBUTED (line item has no campaign)'),
                'market': coalesce(market, 'UNATTRIBUTED (line item has no campaign)'),
                'line_item': line_item,
                'pricing_model': coalesce(pricing_model, 'UNMAPPED (line item not in the source extract)'),
                'reason': reason, 'day': day, 'month': month})] AS labels,
           sum(COLUMNS('revenue|discounts|adjustments|impressions|clicks|media_cost|shortfall'))
    FROM levels
    JOIN labelled_facts USING (source)
    WHERE (kept['brand'] IS NULL OR brand IN kept['brand'])
      AND (kept['advertiser'] IS NULL OR advertiser IN kept['advertiser'])
      AND (kept['campaign'] IS NULL OR campaign IN kept['campaign'])
      AND (kept['market'] IS NULL OR market IN kept['market'])
      AND (kept['line_item'] IS NULL OR line_item IN kept['line_item'])
      AND (kept['pricing_model'] IS NULL OR pricing_model IN kept['pricing_model'])
      AND (kept['reason'] IS NULL OR reason IN kept['reason'])
      AND (kept['day'] IS NULL OR day IN kept['day'])
      AND (kept['month'] IS NULL OR month IN kept['month'])
    GROUP BY ALL
),
groups AS (
    SELECT sums.* FROM sums JOIN plans USING (plan_id) WHERE len(dimensions) > 0
    UNION ALL BY NAME
    SELECT whole.*, sums.* EXCLUDE (plan_id, total_level, labels)
    FROM (
        SELECT plan_id, 0 AS total_level, []::VARCHAR[] AS labels, if(count(*) > 1, 0, NULL) AS filler
        FROM plan_sources WHERE len(dimensions) = 0 GROUP BY plan_id
    ) whole
    LEFT JOIN sums USING (plan_id)
),
filled AS (
    SELECT plan_id, total_level, labels,
           coalesce(COLUMNS(* EXCLUDE (plan_id, total_level, labels, filler)), filler)
    FROM groups
),
cells AS (
    FROM (
        SELECT plan_id, total_level, labels,
               round(COLUMNS(* EXCLUDE (plan_id, total_level, labels)), 2)::DECIMAL(38,4),
               round(net_revenue + adjustments, 2)::DECIMAL(38,4) AS billed_revenue,
               round((impressions_to_date * 100000 // nullif(expected_impressions, 0))::DECIMAL(28,0)
                   * 0.00001, 4)::DECIMAL(38,4) AS pacing_ratio
        FROM filled
    ) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (plan_id, total_level, labels))))
),
ranked AS (
    SELECT *, max(direction * value) FILTER (measure = order_by)
                  OVER (PARTITION BY plan_id, total_level, labels) AS rank_value
    FROM cells JOIN plans USING (plan_id)
    WHERE measure IN measures
)
SELECT plan_id, total_level, labels[1] AS brand, labels[2] AS advertiser, labels[3] AS campaign,
       labels[4] AS market, labels[5] AS line_item, labels[6] AS pricing_model, labels[7] AS reason,
       labels[8] AS day, labels[9] AS month, measure, value
FROM ranked
QUALIFY coalesce(row_limit, 0) <= 0
     OR dense_rank() OVER (PARTITION BY plan_id ORDER BY rank_value, total_level, labels) <= row_limit
