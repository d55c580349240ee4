-- uses: usable_ledger, load_customers
SELECT transaction_id, arg_min(sale_date, seq) AS datesale, arg_min(customer_id, seq) AS customer,
       sum(total_line_value) AS total
FROM usable_ledger JOIN load_customers USING (customer_email)
GROUP BY transaction_id
