SELECT *, flight_start + unnest(range(least(flight_end, DATE '2026-06-30') - flight_start + 1))::INT
              AS event_date_local
FROM line_items
