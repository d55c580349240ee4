-- uses: usable_ledger
SELECT customer_email, row_number() OVER own AS item_no,
       first(customer_name) OVER own AS customer_name, transaction_id, sale_date, product_sku,
       product_name, product_category, quantity, unit_price, total_line_value, supplier_name,
       supplier_email
FROM usable_ledger
WINDOW own AS (PARTITION BY customer_email ORDER BY seq)
