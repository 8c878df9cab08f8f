-- uses: fct_delivery_daily
SELECT campaign_id, reporting_month, measure, sum(amount) AS value
FROM (
    SELECT campaign_id, reporting_month, COLUMNS('_usd$|^impressions$|^clicks$')::DECIMAL(38,6)
    FROM fct_delivery_daily
) UNPIVOT (amount FOR measure IN (COLUMNS(* EXCLUDE (campaign_id, reporting_month))))
GROUP BY ALL
