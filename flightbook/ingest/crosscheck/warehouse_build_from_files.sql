-- uses: stg_advertisers, stg_campaigns, stg_line_items, stg_delivery_daily, stg_billing_adjustments
WITH advertisers AS (
    FROM (SELECT DISTINCT * FROM stg_advertisers WHERE COLUMNS('_id$') IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY advertiser_id) = 1
),
campaigns AS (
    FROM (SELECT DISTINCT * FROM stg_campaigns WHERE COLUMNS('_id$') IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY campaign_id) = 1
),
line_items AS (
    FROM (SELECT DISTINCT * FROM stg_line_items WHERE line_item_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY line_item_id) = 1
),
delivery_daily AS (
    FROM stg_delivery_daily WHERE line_item_id IS NOT NULL AND event_date_local IS NOT NULL
),
billing_adjustments AS (
    FROM stg_billing_adjustments WHERE COLUMNS(* EXCLUDE (reason)) IS NOT NULL
)
FROM <<warehouse_build>>
