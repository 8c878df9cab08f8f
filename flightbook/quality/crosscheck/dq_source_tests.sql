WITH counts(model, failures_by_test) AS (
    SELECT 'advertisers', MAP {
        'advertiser_id unique':
            (SELECT count(*) FROM (SELECT 1 FROM advertisers GROUP BY advertiser_id HAVING count(*) > 1)),
        'advertiser_id not_null': count(*) - count(advertiser_id),
        'parent_advertiser_id not_null': count(*) - count(parent_advertiser_id)
    } FROM advertisers
    UNION ALL SELECT 'campaigns', MAP {
        'campaign_id unique':
            (SELECT count(*) FROM (SELECT 1 FROM campaigns GROUP BY campaign_id HAVING count(*) > 1)),
        'campaign_id not_null': count(*) - count(campaign_id),
        'advertiser_id not_null': count(*) - count(advertiser_id),
        'market accepted_values': count(DISTINCT market) FILTER (market NOT IN ('US', 'EMEA', 'APAC'))
    } FROM campaigns
    UNION ALL SELECT 'line_items', MAP {
        'line_item_id unique':
            (SELECT count(*) FROM (SELECT 1 FROM line_items GROUP BY line_item_id HAVING count(*) > 1)),
        'line_item_id not_null': count(*) - count(line_item_id),
        'pricing_model not_null': count(*) - count(pricing_model),
        'pricing_model accepted_values':
            count(DISTINCT pricing_model) FILTER (pricing_model NOT IN ('CPM', 'FLAT_FEE'))
    } FROM line_items
    UNION ALL SELECT 'delivery_daily', MAP {
        'line_item_id not_null': count(*) - count(line_item_id),
        'event_date_local not_null': count(*) - count(event_date_local),
        'impressions not_null': count(*) - count(impressions),
        'clicks not_null': count(*) - count(clicks),
        'media_cost_usd not_null': count(*) - count(media_cost_usd)
    } FROM delivery_daily
    UNION ALL SELECT 'billing_adjustments', MAP {
        'campaign_id not_null': count(*) - count(campaign_id),
        'billing_month not_null': count(*) - count(billing_month),
        'adjustment_usd not_null': count(*) - count(adjustment_usd)
    } FROM billing_adjustments
)
SELECT model, split_part(t.key, ' ', 1) AS column_name, split_part(t.key, ' ', 2) AS test,
       t.value AS failures, if(failures > 0, 'fail', 'pass') AS status
FROM (SELECT model, unnest(map_entries(failures_by_test)) AS t FROM counts)
