SELECT *
FROM (
    SELECT 'shop_product' AS table_name, product_sku AS row_key, 'product_category' AS column_name,
           product_category::VARCHAR AS missing_value
    FROM shop_product ANTI JOIN shop_category ON product_category = category_id
    UNION ALL SELECT 'shop_product_supplier', id, 'product_sku', product_sku
              FROM shop_product_supplier ANTI JOIN shop_product USING (product_sku)
    UNION ALL SELECT 'shop_product_supplier', id, 'supplier_id', supplier_id
              FROM shop_product_supplier ANTI JOIN shop_supplier USING (supplier_id)
    UNION ALL SELECT 'shop_customer', customer_id, 'city', city
              FROM shop_customer ANTI JOIN shop_city ON city = city_id
    UNION ALL SELECT 'shop_sale', transaction_id, 'customer', customer
              FROM shop_sale ANTI JOIN shop_customer ON customer = customer_id
    UNION ALL SELECT 'shop_sale_product', line_id, 'sale', sale
              FROM shop_sale_product ANTI JOIN shop_sale ON sale = transaction_id
    UNION ALL SELECT 'shop_sale_product', line_id, 'product_sku', product_sku
              FROM shop_sale_product ANTI JOIN shop_product USING (product_sku)
)
WHERE missing_value IS NOT NULL
