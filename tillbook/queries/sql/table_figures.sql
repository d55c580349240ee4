SELECT 'shop_city' AS table_name, count(*) AS row_count, 0::DECIMAL(38, 3) AS money_sum
FROM shop_city
UNION ALL SELECT 'shop_category', count(*), 0 FROM shop_category
UNION ALL SELECT 'shop_supplier', count(*), 0 FROM shop_supplier
UNION ALL SELECT 'shop_customer', count(*), 0 FROM shop_customer
UNION ALL SELECT 'shop_product', count(*), coalesce(sum(unit_price), 0) FROM shop_product
UNION ALL SELECT 'shop_product_supplier', count(*), coalesce(sum(total_line_value), 0)
          FROM shop_product_supplier
UNION ALL SELECT 'shop_sale', count(*), coalesce(sum(total), 0) FROM shop_sale
UNION ALL SELECT 'shop_sale_product', count(*), coalesce(sum(sub_total), 0) FROM shop_sale_product
