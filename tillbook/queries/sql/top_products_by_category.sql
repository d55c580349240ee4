-- uses: products_with_category
SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY total_revenue DESC, product_sku)
              AS rank_no
FROM (
    SELECT product_sku, product_name, category_name, count(sale) AS times_sold,
           coalesce(sum(amount), 0)::BIGINT AS total_quantity_sold,
           coalesce(sum(sub_total), 0) AS total_revenue
    FROM products_with_category LEFT JOIN shop_sale_product USING (product_sku)
    GROUP BY ALL
)
