SELECT md5(advertiser_id) AS parent_advertiser_key, advertiser_id AS parent_advertiser_id,
       advertiser_name AS parent_advertiser_name
FROM advertisers
WHERE parent_advertiser_id = advertiser_id
