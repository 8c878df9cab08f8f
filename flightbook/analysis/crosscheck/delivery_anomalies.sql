-- uses: daily_volumes
SELECT *, median(abs(impressions - "median")) OVER (PARTITION BY line_item_id) AS deviation,
       if(impressions > "median", 'high', 'low') AS direction
FROM (
    SELECT *, median(impressions) OVER (PARTITION BY line_item_id) AS "median"
    FROM daily_volumes
    QUALIFY count(*) OVER (PARTITION BY line_item_id) >= 14
)
QUALIFY deviation > 0 AND abs(impressions - "median") > 6 * deviation
