-- uses: export_records
SELECT file_name, entity, count(*) AS line_count,
       count(*) FILTER (fault = 'skipped') AS skipped,
       count(*) FILTER (fault IN ('bad_form', 'field_count')) AS malformed,
       line_count - skipped - malformed AS loaded,
       sum(if(fault IS NULL OR column_name IS NOT NULL, len(fields) - list_count(fields), 0))::BIGINT
           AS null_fields
FROM export_records
GROUP BY file_name, entity
