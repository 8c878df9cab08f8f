SELECT campaign_id, advertiser_id, md5(advertiser_id) AS advertiser_key,
       parent_advertiser_id, md5(parent_advertiser_id) AS parent_advertiser_key
FROM campaigns
LEFT JOIN advertisers USING (advertiser_id)
