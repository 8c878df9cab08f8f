-- uses: metric_facts
WITH entries(name, month, gross, discount, adjustment) AS (
    SELECT brand, month, gross_revenue, discounts, 0 FROM metric_facts WHERE source = 'delivery'
    UNION ALL SELECT brand, month, 0, 0, adjustments FROM metric_facts WHERE source = 'adjustments'
)
FROM <<quarter_statement>>
