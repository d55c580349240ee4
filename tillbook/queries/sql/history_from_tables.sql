-- uses: products_with_category
WITH holders AS (
    SELECT DISTINCT ON (email_key) lower(customer_email) AS email_key, customer_email, customer_name
    FROM shop_customer WHERE customer_email IS NOT NULL ORDER BY customer_id
), purchases AS (
    SELECT lower(customer_email) AS email_key,
           row_number() OVER (PARTITION BY lower(customer_email)
                              ORDER BY datesale DESC NULLS FIRST, transaction_id, line_id) AS place,
           transaction_id, datesale AS sale_date, product_sku, product_name,
           category_name AS product_category, amount AS quantity, unit_price,
           sub_total AS total_line_value, supplier_name, supplier_email
    FROM shop_customer
    JOIN shop_sale ON customer = customer_id
    JOIN shop_sale_product ON sale = transaction_id
    JOIN products_with_category USING (product_sku)
    LEFT JOIN (SELECT DISTINCT ON (product_sku) product_sku, supplier_id
               FROM shop_product_supplier ORDER BY id) USING (product_sku)
    LEFT JOIN shop_supplier USING (supplier_id)
)
SELECT customer_email, coalesce(place, 0) AS item_no, customer_name,
       purchases.* EXCLUDE (email_key, place)
FROM holders LEFT JOIN purchases USING (email_key)
