-- uses: account_ancestors, labelled_facts
WITH own AS (
    SELECT advertiser_id, sum(coalesce(net_revenue + adjustments, 0)) AS billed
    FROM advertisers LEFT JOIN labelled_facts USING (advertiser_id)
    GROUP BY ALL
)
SELECT head.advertiser_id, head.billed AS own_billed_usd, count(*) AS family_size,
       sum(member.billed) AS family_billed_usd
FROM own head
JOIN account_ancestors r ON r.ancestor_id = head.advertiser_id
JOIN own member ON member.advertiser_id = r.advertiser_id
GROUP BY ALL
