SELECT *, old_value IS DISTINCT FROM total_line_value AS changed
FROM (
    SELECT id, held.product_sku, supplier_id, quantity, held.total_line_value AS old_value,
           if(product.product_sku IS NULL, held.total_line_value,
              quantity * coalesce(unit_price, 0)::DECIMAL(38, 3)) AS total_line_value
    FROM shop_product_supplier held
    LEFT JOIN shop_product product ON held.product_sku = product.product_sku
)
