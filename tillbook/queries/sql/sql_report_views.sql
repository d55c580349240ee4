-- uses: suppliers_ranked, top_products_by_category, customer_transaction_lines, customer_totals
WITH figures(object_name, argument, row_count, money_sum) AS (
    SELECT unnest(['suppliers_inventory_summary_view', 'sp_get_suppliers_inventory_summary']), '',
           count(*), sum(total_inventory_value)
    FROM suppliers_ranked
    UNION ALL SELECT 'products_revenue_by_category_view', '', count(*), sum(total_revenue)
              FROM top_products_by_category
    UNION ALL SELECT 'customer_transaction_lines_view', '', count(*), sum(line_total)
              FROM customer_transaction_lines
    UNION ALL SELECT 'customer_totals_view', '', count(*), sum(total_spent) FROM customer_totals
    UNION ALL
    SELECT 'sp_get_products_revenue_by_category', category_name, count(product_sku),
           sum(total_revenue)
    FROM (SELECT DISTINCT category_name FROM shop_category WHERE category_name IS NOT NULL)
    LEFT JOIN top_products_by_category USING (category_name)
    GROUP BY category_name
)
SELECT * REPLACE (coalesce(money_sum, 0) AS money_sum) FROM figures
