-- uses: usable_ledger, load_suppliers, load_products
SELECT row_number() OVER (ORDER BY seq) AS id, product_sku, supplier_id, quantity,
       quantity * product.unit_price::DECIMAL(38, 3) AS total_line_value
FROM (SELECT DISTINCT ON (product_sku, supplier_email) * FROM usable_ledger ORDER BY seq)
JOIN load_suppliers USING (supplier_email)
JOIN load_products product USING (product_sku)
