WITH RECURSIVE named AS (
    SELECT *, nullif(trim(regexp_replace(lower(advertiser_name), '[ \t\r\n]+', ' ', 'g'), ' '), '')
                  AS clean
    FROM advertisers
),
links(a, b) AS (
    SELECT x.advertiser_id, y.advertiser_id
    FROM named x, named y
    WHERE x.clean = y.clean
       OR x.parent_advertiser_id = y.advertiser_id OR y.parent_advertiser_id = x.advertiser_id
),
reached(a, b) AS (
    SELECT advertiser_id, advertiser_id FROM advertisers
    UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS advertiser_id, min(b) AS cluster_id, count(*) AS cluster_size,
       count(*) FILTER (b = parent_advertiser_id) AS brand_count
FROM reached
JOIN advertisers ON advertiser_id = b
GROUP BY a
