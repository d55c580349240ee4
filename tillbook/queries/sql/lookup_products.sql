-- uses: requests, products_with_category
SELECT seq, product_sku IS NOT NULL AS is_found, product.*
FROM requests LEFT JOIN products_with_category product ON path_key = product_sku
WHERE entity = 'product' AND verb = 'get'
