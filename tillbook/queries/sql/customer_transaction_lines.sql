SELECT line_id, customer_id, customer_email, customer_name, transaction_id, datesale, product_sku,
       product_name, amount AS quantity, unit_price, sub_total AS line_total,
       row_number() OVER (PARTITION BY customer_id
                          ORDER BY datesale DESC NULLS FIRST, transaction_id, line_id) AS item_no
FROM shop_sale_product
JOIN shop_sale ON sale = transaction_id
JOIN shop_customer ON customer = customer_id
LEFT JOIN shop_product USING (product_sku)
