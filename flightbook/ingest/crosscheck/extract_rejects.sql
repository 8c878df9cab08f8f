-- uses: export_records
SELECT file_name, line_no, entity, line_text, fault AS reason, column_name
FROM export_records
WHERE fault <> 'skipped'
