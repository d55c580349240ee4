-- uses: requests
SELECT seq,
       if(line_id IS NULL, 0, row_number() OVER (
           PARTITION BY seq ORDER BY product_sku NULLS LAST, line_id))::INTEGER AS item_no,
       transaction_id IS NOT NULL AS is_found, transaction_id, customer_email, customer_name,
       datesale, total, product_sku, product_name, amount AS quantity, unit_price, sub_total
FROM (SELECT seq, path_key FROM requests WHERE entity = 'sale' AND verb = 'get')
LEFT JOIN (FROM shop_sale JOIN shop_customer ON customer = customer_id) ON path_key = transaction_id
LEFT JOIN shop_sale_product ON sale = transaction_id
LEFT JOIN shop_product USING (product_sku)
