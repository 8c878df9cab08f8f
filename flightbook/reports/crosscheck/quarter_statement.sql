-- Lays out a table `entries` that the enclosing query defines.
SELECT if(grouping(name) = 1, 'ALL BRANDS', name) AS brand,
       if(grouping(month) = 1, 'Q2 2026 TOTAL', month) AS reporting_month,
       bit_count(grouping(name, month))::INT AS total_level,
       round(sum(gross), 2) AS gross_revenue_usd, round(sum(discount), 2) AS discount_usd,
       round(sum(gross - discount), 2) AS net_revenue_usd, sum(adjustment) AS adjustments_usd,
       round(sum(gross - discount) + sum(adjustment), 2) AS billed_revenue_usd
FROM entries
WHERE month IN ('2026-04', '2026-05', '2026-06')
GROUP BY ROLLUP (name, month)
