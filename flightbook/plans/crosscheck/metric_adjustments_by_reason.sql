SELECT reason, sum(adjustment_usd) AS adjustments FROM billing_adjustments GROUP BY ALL
