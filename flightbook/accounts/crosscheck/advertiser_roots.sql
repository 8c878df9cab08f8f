-- uses: account_ancestors
SELECT r.advertiser_id,
       CASE
           WHEN bool_or(ancestor_id = parent_advertiser_id) THEN 'rooted'
           WHEN bool_or(parent_advertiser_id IS NULL) THEN 'dangling'
           ELSE 'loop'
       END AS status,
       max(ancestor_id) FILTER (ancestor_id = parent_advertiser_id) AS root_id,
       max(advertiser_name) FILTER (ancestor_id = parent_advertiser_id) AS root_name,
       if(status = 'rooted', count(*) - 1, NULL)::INT AS depth
FROM account_ancestors r
LEFT JOIN advertisers a ON a.advertiser_id = r.ancestor_id
GROUP BY r.advertiser_id
