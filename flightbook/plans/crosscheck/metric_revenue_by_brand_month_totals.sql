-- uses: report_revenue_mart
SELECT if(total_level > 1, 'ALL', brand) AS brand, if(total_level > 0, 'ALL', reporting_month) AS month,
       total_level, gross_revenue_usd AS gross_revenue, discount_usd AS discounts,
       net_revenue_usd AS net_revenue, adjustments_usd AS adjustments,
       billed_revenue_usd AS billed_revenue
FROM report_revenue_mart
WHERE adjustments_usd IS NOT NULL
