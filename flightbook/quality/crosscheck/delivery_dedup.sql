SELECT *, count(*) AS copies FROM delivery_daily GROUP BY ALL
