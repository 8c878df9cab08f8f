-- Every account with itself and each id that its parent links lead to.
WITH RECURSIVE reached(advertiser_id, ancestor_id) AS (
    SELECT advertiser_id, advertiser_id FROM advertisers
    UNION
    SELECT r.advertiser_id, a.parent_advertiser_id
    FROM reached r JOIN advertisers a ON a.advertiser_id = r.ancestor_id
)
FROM reached
