-- uses: due_days, daily_volumes
WITH curve AS (
    SELECT line_item_id, due.event_date_local AS pacing_as_of_date,
           round(contracted_impressions * round(((due.event_date_local - flight_start + 1) * 100000000000
               // (flight_end - flight_start + 1)) * 0.00000000001, 10))::BIGINT AS expected,
           coalesce(served, 0) AS delivered
    FROM due_days due
    ASOF LEFT JOIN (
        SELECT *, sum(impressions) OVER (PARTITION BY line_item_id ORDER BY event_date_local) AS served
        FROM daily_volumes
    ) USING (line_item_id, event_date_local)
    WHERE pricing_model = 'CPM' AND contracted_impressions IS NOT NULL AND flight_end IS NOT NULL
),
stretches AS (
    SELECT *, count(*) FILTER (delivered >= expected)
                  OVER (PARTITION BY line_item_id ORDER BY pacing_as_of_date) AS stretch
    FROM curve
)
SELECT line_item_id, pacing_as_of_date, expected AS expected_impressions_to_date,
       delivered::BIGINT AS delivered_impressions_to_date,
       round((delivered * 10000000 // nullif(expected, 0))::DECIMAL(28,0) * 0.0000001, 6)::DECIMAL(18,6)
           AS pacing_ratio,
       count(*) FILTER (delivered < expected)
           OVER (PARTITION BY line_item_id, stretch ORDER BY pacing_as_of_date) AS days_behind
FROM stretches
