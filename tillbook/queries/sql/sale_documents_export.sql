SELECT transaction_id,
       count(line_id) OVER (PARTITION BY transaction_id ORDER BY product_sku, line_id)::INTEGER
           AS item_no,
       customer_email, customer_name, datesale AS sale_date, total, product_sku, product_name,
       amount AS quantity, unit_price, sub_total AS subtotal
FROM shop_sale
JOIN shop_customer ON customer = customer_id
LEFT JOIN (FROM shop_sale_product WHERE product_sku <> '') ON sale = transaction_id
LEFT JOIN shop_product USING (product_sku)
