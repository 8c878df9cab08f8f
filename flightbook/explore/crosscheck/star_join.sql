-- uses: labelled_facts
SELECT brand AS parent_advertiser_name, advertiser AS advertiser_name, f.market, timezone,
       pricing_model, month AS reporting_month, count(*) AS delivery_rows,
       sum(impressions)::BIGINT AS impressions, round(sum(net_revenue), 2) AS net_revenue_usd
FROM labelled_facts f
LEFT JOIN campaigns USING (campaign_id)
WHERE source = 'delivery'
GROUP BY ALL
