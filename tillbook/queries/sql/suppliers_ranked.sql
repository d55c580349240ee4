SELECT *, row_number() OVER (ORDER BY total_inventory_value DESC, supplier_id) AS rank_no
FROM (
    SELECT supplier_id, supplier_name, supplier_email,
           count(DISTINCT product_sku) AS total_items_supplied,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
           coalesce(sum(total_line_value), 0) AS total_inventory_value
    FROM shop_supplier LEFT JOIN shop_product_supplier USING (supplier_id)
    GROUP BY ALL
)
