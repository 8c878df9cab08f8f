-- uses: campaign_owners
SELECT md5(line_item_id) AS line_item_key, line_item_id, md5(campaign_id) AS campaign_key,
       campaign_id, advertiser_key, advertiser_id, parent_advertiser_key, parent_advertiser_id,
       pricing_model, rate, contracted_impressions,
       if(discount_pct > 1, discount_pct * 0.01, discount_pct)::DECIMAL(18,6) AS discount_rate,
       flight_start, flight_end, flight_end - flight_start + 1 AS flight_days,
       booked.line_item_id IS NULL AS is_unmapped
FROM (SELECT line_item_id FROM line_items UNION SELECT line_item_id FROM delivery_daily)
LEFT JOIN line_items booked USING (line_item_id)
LEFT JOIN campaign_owners USING (campaign_id)
