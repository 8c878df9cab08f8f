-- uses: campaign_billing
-- Walks through each campaign's months one at a time, as a bookkeeper would.
WITH RECURSIVE months AS (
    SELECT campaign_id, reporting_month, billed_revenue_usd AS billed,
           row_number() OVER (PARTITION BY campaign_id ORDER BY reporting_month) AS place
    FROM campaign_billing
    WHERE regexp_full_match(reporting_month, '[0-9]{4}-[0-9]{2}')
),
ledger AS (
    SELECT campaign_id, reporting_month, place, 0::DECIMAL(38,2) AS brought, billed AS balance
    FROM months WHERE place = 1
    UNION ALL
    SELECT months.campaign_id, months.reporting_month, months.place,
           greatest(-balance, 0), billed - greatest(-balance, 0)
    FROM ledger
    JOIN months ON months.campaign_id = ledger.campaign_id AND months.place = ledger.place + 1
)
SELECT campaign_id, reporting_month, billed_revenue_usd, brought AS credit_brought_usd,
       if(balance < 0, 0, balance) AS invoice_usd, if(balance > 0, 0, -balance) AS credit_carried_usd
FROM campaign_billing
LEFT JOIN ledger USING (campaign_id, reporting_month)
