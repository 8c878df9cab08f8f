-- uses: report_risk_mart
FROM report_risk_mart
