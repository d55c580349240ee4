-- uses: requests, validate_product_requests
SELECT *, false AS is_new FROM shop_product
UNION ALL (
    SELECT DISTINCT ON (sku) sku, product_name, category_id, unit_price, true
    FROM requests
    JOIN validate_product_requests USING (seq, verb)
    ANTI JOIN shop_product ON sku = product_sku
    WHERE verb = 'create' AND is_valid
    ORDER BY seq
)
