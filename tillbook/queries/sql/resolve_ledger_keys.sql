-- uses: usable_ledger
WITH mentions AS (
    SELECT 'category' AS entity, product_category AS key_value, seq FROM usable_ledger
    UNION ALL SELECT 'city', city_name, seq FROM usable_ledger
    UNION ALL SELECT 'supplier', supplier_email, seq FROM usable_ledger
    UNION ALL SELECT 'customer', customer_email, seq FROM usable_ledger
), held AS (
    SELECT 'category' AS entity, category_name AS key_value, category_id AS id FROM shop_category
    UNION ALL SELECT 'city', city_name, city_id FROM shop_city
    UNION ALL SELECT 'supplier', supplier_email, supplier_id FROM shop_supplier
    UNION ALL SELECT 'customer', customer_email, customer_id FROM shop_customer
), referred AS (
    SELECT 'category' AS entity, product_category AS id FROM shop_product
    UNION ALL SELECT 'city', city FROM shop_customer
    UNION ALL SELECT 'supplier', supplier_id FROM shop_product_supplier
    UNION ALL SELECT 'customer', customer FROM shop_sale
), used AS (
    -- The very highest ids are placeholders for "unknown", which counting never reaches.
    SELECT entity, id FROM held UNION ALL FROM referred WHERE id < 9223370937343148032
), matched AS (
    SELECT entity, key_value, min(seq) AS first_seq, min(id) AS id
    FROM mentions LEFT JOIN held USING (entity, key_value)
    GROUP BY ALL
)
SELECT entity, key_value, first_seq,
       coalesce(id, coalesce(highest, 0)
           + row_number() OVER (PARTITION BY entity, id IS NULL ORDER BY first_seq)) AS entity_id,
       id IS NULL AS is_new
FROM matched
LEFT JOIN (SELECT entity, max(id) AS highest FROM used GROUP BY ALL) USING (entity)
