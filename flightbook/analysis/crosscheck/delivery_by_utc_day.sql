WITH local_days AS (
    SELECT event_date_local, zones.name AS zone, sum(impressions) AS served
    FROM (SELECT DISTINCT * FROM delivery_daily WHERE impressions IS NOT NULL)
    LEFT JOIN line_items USING (line_item_id)
    LEFT JOIN campaigns USING (campaign_id)
    LEFT JOIN pg_timezone_names() zones
        ON zones.name = timezone AND timezone LIKE '%/%' AND timezone NOT LIKE 'SystemV/%'
    GROUP BY ALL
),
shares AS (
    SELECT *, event_date_local + shift AS utc_date,
           epoch(timezone(coalesce(zone, 'UTC'), event_date_local::TIMESTAMP)) AS begins,
           epoch(timezone(coalesce(zone, 'UTC'), (event_date_local + 1)::TIMESTAMP)) AS ends,
           (least(ends, epoch(utc_date + 1)) - greatest(begins, epoch(utc_date))) / (ends - begins) AS share
    FROM local_days, unnest([-1, 0, 1]) shifts(shift)
)
SELECT utc_date, zone IS NOT NULL AS zone_known, sum(served * share) AS impressions
FROM shares
WHERE share > 0
GROUP BY ALL
