-- uses: table_figures, load_cities, load_categories, load_suppliers, load_customers
-- uses: load_products, load_product_suppliers, load_sale_headers, load_sale_lines
WITH loaded(table_name, row_count, money_sum) AS (
    SELECT 'shop_city', count(*), 0::DECIMAL(38, 3) FROM load_cities
    UNION ALL SELECT 'shop_category', count(*), 0 FROM load_categories
    UNION ALL SELECT 'shop_supplier', count(*), 0 FROM load_suppliers
    UNION ALL SELECT 'shop_customer', count(*), 0 FROM load_customers
    UNION ALL SELECT 'shop_product', count(*), sum(unit_price) FROM load_products
    UNION ALL SELECT 'shop_product_supplier', count(*), sum(total_line_value)
              FROM load_product_suppliers
    UNION ALL SELECT 'shop_sale', count(*), sum(total) FROM load_sale_headers
    UNION ALL SELECT 'shop_sale_product', count(*), sum(sub_total) FROM load_sale_lines
)
SELECT 'stopped' AS phase, * FROM table_figures
UNION ALL
SELECT 'restarted', table_name, row_count, coalesce(money_sum, 0) FROM loaded
