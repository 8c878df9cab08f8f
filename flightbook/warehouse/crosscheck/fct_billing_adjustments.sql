-- uses: campaign_owners
SELECT md5(format('{}|{}|{}|{}', campaign_id, billing_month, adjustment_usd::VARCHAR, reason))
           AS billing_adjustment_key,
       campaign_id, md5(campaign_id) AS campaign_key, owner.* EXCLUDE (campaign_id),
       billing_month, adjustment_usd, reason
FROM billing_adjustments
LEFT JOIN campaign_owners owner USING (campaign_id)
