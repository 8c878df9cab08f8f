FROM (VALUES
    ('dim_parent_advertisers', 'parent_advertiser_key'),
    ('dim_advertisers', 'advertiser_key'),
    ('dim_campaigns', 'campaign_key'),
    ('dim_line_items', 'line_item_key'),
    ('fct_delivery_daily', 'delivery_key'),
    ('fct_line_items', 'line_item_pacing_key'),
    ('fct_billing_adjustments', 'billing_adjustment_key')
) keys(owner, column_name)
