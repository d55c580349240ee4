-- uses: load_suppliers, load_product_suppliers
SELECT supplier_email, supplier_name, count(*) AS total_items_supplied,
       sum(quantity)::BIGINT AS total_quantity, sum(total_line_value) AS total_inventory_value,
       row_number() OVER (ORDER BY sum(total_line_value) DESC, supplier_id) AS rank_no
FROM load_suppliers JOIN load_product_suppliers USING (supplier_id)
GROUP BY supplier_id, supplier_email, supplier_name
