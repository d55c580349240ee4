-- uses: requests, validate_product_requests
SELECT product_sku,
       coalesce(arg_max(new.product_name, seq), any_value(old.product_name)) AS product_name,
       coalesce(arg_max(category_id, seq), any_value(product_category)) AS product_category,
       coalesce(arg_max(new.unit_price, seq), any_value(old.unit_price)) AS unit_price,
       count(seq) AS patches_matched
FROM shop_product old
LEFT JOIN (FROM requests JOIN validate_product_requests USING (seq, verb)
           WHERE verb = 'update' AND is_valid) new ON path_key = product_sku
GROUP BY product_sku
