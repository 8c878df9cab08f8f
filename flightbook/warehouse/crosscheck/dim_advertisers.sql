SELECT md5(a.advertiser_id) AS advertiser_key, a.advertiser_id,
       md5(a.parent_advertiser_id) AS parent_advertiser_key, a.parent_advertiser_id,
       a.advertiser_name,
       if(p.advertiser_id = p.parent_advertiser_id, p.advertiser_name, NULL) AS parent_advertiser_name
FROM advertisers a
LEFT JOIN advertisers p ON p.advertiser_id = a.parent_advertiser_id
