SELECT source, unnest(measures) AS measure FROM (VALUES
    ('delivery', ['gross_revenue', 'discounts', 'net_revenue', 'media_cost', 'impressions', 'clicks']),
    ('adjustments', ['adjustments']),
    ('line_items', ['impressions_to_date', 'expected_impressions', 'contracted_impressions',
        'revenue_at_risk', 'shortfall_to_date', 'shortfall_full_contract'])
) sources(source, measures)
