-- uses: csv_ledger_read
SELECT line_no AS seq, * EXCLUDE (line_no) FROM csv_ledger_read
