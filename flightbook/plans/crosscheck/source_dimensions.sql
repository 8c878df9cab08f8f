FROM (VALUES
    ('delivery', ['brand', 'advertiser', 'campaign', 'market', 'line_item', 'pricing_model', 'day',
        'month']),
    ('adjustments', ['brand', 'advertiser', 'campaign', 'market', 'reason', 'month']),
    ('line_items', ['brand', 'advertiser', 'campaign', 'market', 'line_item', 'pricing_model'])
) sources(source, carried)
