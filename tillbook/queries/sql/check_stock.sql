-- uses: sale_items
SELECT *, requested <= available AS in_stock,
       bool_and(requested <= available) OVER (PARTITION BY seq) AS sale_in_stock
FROM (
    SELECT seq, item_no, sku, requested, coalesce(sum(quantity), 0)::BIGINT AS available
    FROM sale_items LEFT JOIN shop_product_supplier ON sku = product_sku
    WHERE sku IS NOT NULL AND requested > 0
    GROUP BY ALL
)
