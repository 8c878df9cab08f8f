-- uses: metric_facts
SELECT round(COLUMNS(['gross_revenue', 'discounts', 'net_revenue']), 2), adjustments,
       round(net_revenue + adjustments, 2) AS billed_revenue,
       impressions::BIGINT AS impressions, clicks::BIGINT AS clicks, media_cost,
       impressions_to_date::BIGINT AS impressions_to_date,
       expected_impressions::BIGINT AS expected_impressions,
       contracted_impressions::BIGINT AS contracted_impressions,
       round(revenue_at_risk, 2) AS revenue_at_risk, COLUMNS('^shortfall')::BIGINT,
       round((impressions_to_date * 100000 // nullif(expected_impressions, 0))::DECIMAL(28,0)
           * 0.00001, 4)::DECIMAL(38,4) AS pacing_ratio
FROM (
    SELECT coalesce(sum(COLUMNS('revenue|discounts|adjustments|impressions|clicks|cost|shortfall')), 0)
    FROM metric_facts
)
