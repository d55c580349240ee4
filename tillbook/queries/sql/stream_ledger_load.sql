-- uses: usable_ledger, load_sale_headers, load_customers
SELECT transaction_id, datesale, customer_id, customer_email, customer_name, line_count, total
FROM load_sale_headers
JOIN load_customers ON customer = customer_id
JOIN (SELECT transaction_id, count(*) AS line_count FROM usable_ledger GROUP BY ALL)
    USING (transaction_id)
