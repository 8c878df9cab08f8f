-- uses: delivery_dedup
SELECT reporting_month, sum(copies)::BIGINT AS source_rows, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (impressions < 0) AS negative_impressions,
       count(*) FILTER (clicks > impressions) AS clicks_over_impressions,
       count(*) - count(impressions + clicks + media_cost_usd) AS null_measures,
       count(*) - count(billing_month) AS null_billing_month,
       count(*) FILTER (billing_month <> reporting_month) AS month_drift,
       count(*) - count(booked.line_item_id) AS unmapped,
       count(booked.line_item_id) - count(campaign_id) AS no_campaign,
       count(*) FILTER (event_date_local NOT BETWEEN flight_start AND flight_end) AS out_of_flight
FROM (SELECT *, left(event_date_local::VARCHAR, 7) AS reporting_month FROM delivery_dedup)
LEFT JOIN line_items booked USING (line_item_id)
GROUP BY ALL
