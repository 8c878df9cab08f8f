SELECT md5(campaign_id) AS campaign_key, campaign_id, md5(advertiser_id) AS advertiser_key,
       * EXCLUDE (campaign_id)
FROM campaigns
