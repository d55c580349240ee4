SELECT product_sku, product_name, coalesce(sum(quantity), 0)::BIGINT AS stock,
       count(id) AS stock_rows
FROM shop_product LEFT JOIN shop_product_supplier USING (product_sku)
GROUP BY ALL
