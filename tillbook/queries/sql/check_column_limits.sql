WITH texts(table_name, row_key, column_name, cell, allowed) AS (
    SELECT 'shop_city', city_id::VARCHAR, 'city_name', city_name, 100 FROM shop_city
    UNION ALL SELECT 'shop_category', category_id, 'category_name', category_name, 50
              FROM shop_category
    UNION ALL SELECT 'shop_supplier', supplier_id, unnest(['supplier_name', 'supplier_email']),
                     unnest([supplier_name, supplier_email]), 30 FROM shop_supplier
    UNION ALL SELECT 'shop_product', product_sku, unnest(['product_sku', 'product_name']),
                     unnest([product_sku, product_name]), unnest([30, 100]) FROM shop_product
    UNION ALL SELECT 'shop_product_supplier', id, 'product_sku', product_sku, 30
              FROM shop_product_supplier
    UNION ALL SELECT 'shop_sale_product', line_id, 'product_sku', product_sku, 30
              FROM shop_sale_product
    UNION ALL
    SELECT 'shop_customer', customer_id,
           unnest(['customer_name', 'customer_email', 'customer_phone', 'customer_address']),
           unnest([customer_name, customer_email, customer_phone, customer_address]),
           unnest([30, 30, 15, 100])
    FROM shop_customer
), amounts(table_name, row_key, column_name, cell) AS (
    SELECT 'shop_product', product_sku, 'unit_price', unit_price FROM shop_product
    UNION ALL SELECT 'shop_product_supplier', id, 'total_line_value', total_line_value
              FROM shop_product_supplier
    UNION ALL SELECT 'shop_sale', transaction_id, 'total', total FROM shop_sale
    UNION ALL SELECT 'shop_sale_product', line_id, 'sub_total', sub_total FROM shop_sale_product
)
SELECT table_name, row_key, column_name, 'too_long' AS rule, length(cell)::INTEGER AS char_count
FROM texts WHERE length(cell) > allowed
UNION ALL SELECT table_name, row_key, column_name, 'null', NULL
          FROM texts WHERE column_name = 'city_name' AND cell IS NULL
UNION ALL SELECT table_name, row_key, column_name, 'out_of_range', NULL
          FROM amounts WHERE abs(cell) >= 10000000
