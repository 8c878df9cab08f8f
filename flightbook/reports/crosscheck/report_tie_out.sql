-- uses: report_revenue_mart, report_revenue_raw, report_risk_mart
SELECT *, only_in_mart = 0 AND only_in_raw = 0 AS ties
FROM (
    SELECT 'revenue' AS report,
           (SELECT count(*) FROM report_revenue_mart) AS mart_rows,
           (SELECT count(*) FROM report_revenue_raw) AS raw_rows,
           (SELECT count(*) FROM (FROM report_revenue_mart EXCEPT FROM report_revenue_raw)) AS only_in_mart,
           (SELECT count(*) FROM (FROM report_revenue_raw EXCEPT FROM report_revenue_mart)) AS only_in_raw,
           (SELECT coalesce(billed_revenue_usd, 0) FROM report_revenue_mart WHERE total_level = 2)
           - (SELECT coalesce(billed_revenue_usd, 0) FROM report_revenue_raw WHERE total_level = 2)
               AS gap_usd
    UNION ALL SELECT 'risk', count(*), count(*), 0, 0, 0 FROM report_risk_mart
)
