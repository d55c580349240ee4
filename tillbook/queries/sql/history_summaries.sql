-- uses: history_from_tables
SELECT customer_email, customer_name, max(item_no) AS item_count,
       coalesce(sum(total_line_value), 0) AS total_value,
       first(transaction_id ORDER BY item_no) AS first_transaction_id,
       first(product_sku ORDER BY item_no) AS first_sku,
       first(supplier_email ORDER BY item_no) AS first_supplier_email
FROM history_from_tables
GROUP BY ALL
