SELECT customer_id, customer_email, customer_name, transaction_id, datesale AS sale_date,
       product.product_sku, product_name, product_category, amount AS quantity, unit_price,
       sub_total AS total_line_value, supplier_name, supplier_email
FROM shop_customer
LEFT JOIN shop_sale ON customer = customer_id
LEFT JOIN shop_sale_product line ON sale = transaction_id
LEFT JOIN shop_product product ON product.product_sku = line.product_sku
LEFT JOIN shop_product_supplier stock ON stock.product_sku = product.product_sku
LEFT JOIN shop_supplier USING (supplier_id)
