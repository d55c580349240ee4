-- uses: products_with_category
SELECT supplier_id,
       count(product_sku) OVER (PARTITION BY supplier_id ORDER BY product_sku)::INTEGER AS item_no,
       supplier_email, supplier_name, product_sku, product_name, category_name AS product_category
FROM shop_supplier
LEFT JOIN (SELECT DISTINCT supplier_id, product_sku FROM shop_product_supplier
           WHERE product_sku IS NOT NULL) USING (supplier_id)
LEFT JOIN products_with_category USING (product_sku)
