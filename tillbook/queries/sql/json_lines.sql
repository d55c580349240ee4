SELECT line_no, folder,
       CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
            THEN line_text END::JSON AS doc
FROM file_lines
WHERE folder <> 'ledger'
