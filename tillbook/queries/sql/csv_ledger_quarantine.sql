-- uses: csv_ledger_fields
SELECT line_no, file_name,
       CASE WHEN fields IS NULL THEN 'bad_quote'
            WHEN len(fields) < 14 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason,
       len(fields)::INTEGER AS field_count, line_text
FROM csv_ledger_fields
WHERE len(fields) IS DISTINCT FROM 14
