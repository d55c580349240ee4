-- uses: csv_ledger_rows as ledger_rows, usable_ledger
WITH sales AS (
    SELECT transaction_id, arg_min(sale_date, seq) AS datesale,
           arg_min(customer_email, seq) AS customer_email, sum(total_line_value) AS sale_total
    FROM usable_ledger GROUP BY transaction_id
), customers AS (
    SELECT DISTINCT ON (customer_email) customer_email, customer_name, city_name
    FROM usable_ledger ORDER BY seq
), products AS (
    SELECT product_sku, arg_min(product_name, seq) AS product_name,
           arg_min(product_category, seq) AS category_name, arg_min(unit_price, seq) AS unit_price,
           sum(quantity)::BIGINT AS stock
    FROM (SELECT DISTINCT ON (product_sku, supplier_email) * FROM usable_ledger ORDER BY seq)
    GROUP BY product_sku
)
SELECT seq AS line_id, transaction_id, datesale, customer_email, customer_name, city_name,
       product_sku, product_name, category_name, unit_price, quantity AS amount,
       total_line_value AS sub_total, sale_total, stock
FROM (SELECT seq, transaction_id, product_sku, quantity, total_line_value FROM usable_ledger)
JOIN sales USING (transaction_id)
JOIN customers USING (customer_email)
JOIN products USING (product_sku)
