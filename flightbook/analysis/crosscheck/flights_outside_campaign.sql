-- uses: fct_delivery_daily
SELECT l.line_item_id, l.campaign_id,
       greatest(start_date - flight_start, 0) AS days_before,
       greatest(flight_end - end_date, 0) AS days_after,
       count(f.line_item_id) AS outside_rows,
       coalesce(sum(impressions), 0)::BIGINT AS outside_impressions,
       round(coalesce(sum(net_revenue_usd), 0), 2) AS outside_net_revenue_usd
FROM line_items l
JOIN campaigns c ON c.campaign_id = l.campaign_id
LEFT JOIN fct_delivery_daily f
    ON f.line_item_id = l.line_item_id AND event_date_local NOT BETWEEN start_date AND end_date
WHERE flight_start < start_date OR flight_end > end_date
GROUP BY ALL
