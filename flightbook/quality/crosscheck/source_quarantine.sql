-- uses: dim_advertisers
WITH accounts AS (
    SELECT advertiser_id, if(parent_advertiser_name IS NULL, 'orphan', 'kept') AS outcome
    FROM dim_advertisers
),
orders AS (
    SELECT *, CASE
        WHEN market NOT IN ('US', 'EMEA', 'APAC') THEN 'invalid'
        WHEN advertiser_id NOT IN (SELECT advertiser_id FROM accounts WHERE outcome = 'kept')
        THEN 'orphan' ELSE 'kept' END AS outcome
    FROM campaigns
),
bookings AS (
    SELECT *, CASE
        WHEN coalesce(pricing_model, '') NOT IN ('CPM', 'FLAT_FEE') THEN 'invalid'
        WHEN campaign_id IS NULL THEN 'kept'
        WHEN campaign_id NOT IN (SELECT campaign_id FROM orders WHERE outcome = 'kept')
        THEN 'orphan' ELSE 'kept' END AS outcome
    FROM line_items
),
entries AS (
    SELECT *, CASE
        WHEN reason IS NULL THEN 'invalid'
        WHEN campaign_id NOT IN (SELECT campaign_id FROM orders WHERE outcome = 'kept') THEN 'orphan'
        WHEN count(*) OVER (PARTITION BY campaign_id, billing_month, adjustment_usd, reason) > 1
        THEN 'conflict' ELSE 'kept' END AS outcome
    FROM billing_adjustments
),
served AS (
    SELECT *, CASE
        WHEN impressions + clicks + media_cost_usd IS NULL THEN 'invalid'
        WHEN line_item_id NOT IN (SELECT line_item_id FROM bookings WHERE outcome = 'kept')
        THEN 'orphan'
        WHEN count(DISTINCT (impressions, clicks, media_cost_usd, billing_month))
            FILTER (impressions + clicks + media_cost_usd IS NOT NULL)
            OVER (PARTITION BY line_item_id, event_date_local) > 1
        THEN 'conflict' END AS fault
    FROM delivery_daily
),
short_months AS (
    WITH delivery_daily AS (SELECT * EXCLUDE (fault) FROM served WHERE fault IS NULL)
    SELECT line_item_id, reporting_month, 'flat_fee' AS fee_fault FROM <<dq_flat_fee>>
),
judged(table_name, outcome, amount) AS (
    SELECT 'billing_adjustments', outcome, adjustment_usd FROM entries
    UNION ALL SELECT 'advertisers', outcome, NULL FROM accounts
    UNION ALL SELECT 'campaigns', outcome, NULL FROM orders
    UNION ALL SELECT 'line_items', outcome, NULL FROM bookings
    UNION ALL
    SELECT 'delivery_daily', coalesce(fault, fee_fault, 'kept'), media_cost_usd
    FROM (SELECT *, strftime(event_date_local, '%Y-%m') AS reporting_month FROM served)
    LEFT JOIN short_months USING (line_item_id, reporting_month)
)
SELECT table_name, outcome, count(*) AS row_count, sum(amount) AS amount_usd
FROM judged
GROUP BY ALL
