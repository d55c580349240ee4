SELECT line_no, file_name, line_text,
       CASE WHEN regexp_full_match(line_text || ',', '([ \t]*"([^"]|"")*"[ \t]*,|[^",]*,)+') THEN [
           CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
           FOR field IN [
               trim(padded, ' ' || chr(9))
               FOR padded IN regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^",])*),', 1)]]
       END AS fields
FROM file_lines
WHERE folder = 'ledger' AND trim(line_text, ' ' || chr(9)) <> ''
