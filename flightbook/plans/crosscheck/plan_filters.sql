-- The last filter with values per plan and dimension. It may end up empty.
WITH listed AS (
    SELECT plan_id, [{'dimension': 'month', 'allowed': month_list}] || coalesce(filters, []) AS given
    FROM metric_plans
),
last AS (
    SELECT plan_id, f.dimension, arg_max(f.allowed, place) AS allowed
    FROM (SELECT plan_id, unnest(given) AS f, generate_subscripts(given, 1) AS place FROM listed)
    WHERE f.dimension <> '' AND list_count(f.allowed) > 0
    GROUP BY ALL
)
SELECT plan_id, dimension,
       [v FOR v IN allowed IF v IS NOT NULL AND (dimension <> 'month' OR v SIMILAR TO '\d{4}-\d\d')]
           AS allowed
FROM last
