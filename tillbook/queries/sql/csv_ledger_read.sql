-- uses: csv_ledger_fields
SELECT line_no, fields[1] AS transaction_id, fields[2] AS sale_date, fields[3] AS customer_name,
       fields[4] AS customer_email, fields[5] AS customer_address, fields[6] AS customer_phone,
       fields[7] AS product_category, fields[8] AS product_sku, fields[9] AS product_name,
       fields[10] AS unit_price, fields[11] AS quantity, fields[12] AS total_line_value,
       fields[13] AS supplier_name, fields[14] AS supplier_email
FROM csv_ledger_fields
WHERE len(fields) = 14 AND fields[1:2] <> ['transaction_id', 'date']
