-- Every line of a known entity with its fields as text, and what is wrong with it, if anything.
WITH layouts(entity, width, typed) AS (VALUES
    ('advertisers', 3, []::STRUCT(place INT, name VARCHAR, kind VARCHAR)[]),
    ('campaigns', 7, [(6, 'start_date', 'date'), (7, 'end_date', 'date')]),
    ('line_items', 8, [(4, 'rate', 'rate'), (5, 'contracted_impressions', 'count'),
        (6, 'discount_pct', 'rate'), (7, 'flight_start', 'date'), (8, 'flight_end', 'date')]),
    ('delivery_daily', 6, [(2, 'event_date_local', 'date'), (3, 'impressions', 'count'),
        (4, 'clicks', 'count'), (5, 'media_cost_usd', 'money')]),
    ('billing_adjustments', 4, [(3, 'adjustment_usd', 'money')])
),
split AS (
    SELECT *,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM extract_lines
    JOIN layouts USING (entity)
),
checked AS (
    SELECT *,
           list_filter(typed, lambda c: fields[c.place] IS NOT NULL AND NOT if(
               c.kind = 'date',
               regexp_full_match(fields[c.place], ' *\d{4}-\d\d-\d\d *')
                   AND coalesce(try_cast(fields[c.place] AS DATE) >= DATE '0001-01-01', false),
               regexp_full_match(fields[c.place], ' *-?\d+(\.\d+)? *') AND CASE c.kind
                   WHEN 'rate' THEN try_cast(fields[c.place] AS DECIMAL(18,4)) IS NOT NULL
                   WHEN 'money' THEN try_cast(fields[c.place] AS DECIMAL(18,2)) IS NOT NULL
                   ELSE try_cast(try_cast(fields[c.place] AS DECIMAL(38,0)) AS BIGINT) IS NOT NULL
               END))[1] AS first_bad
    FROM split
)
SELECT file_name, line_no, entity, line_text, fields,
       CASE
           WHEN line_no = 1 OR line_text IS NULL OR line_text = '' THEN 'skipped'
           WHEN regexp_matches(line_text, '[\r\n]')
               OR NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'bad_form'
           WHEN len(fields) <> width THEN 'field_count'
           WHEN first_bad.kind = 'date' THEN 'bad_date'
           WHEN first_bad.kind <> 'date' THEN 'bad_number'
       END AS fault,
       if(fault IN ('bad_date', 'bad_number'), first_bad.name, NULL) AS column_name
FROM checked
