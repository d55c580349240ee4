-- uses: keyed_documents
SELECT check_name, key_value, count(*) AS copies, min(id) AS first_id
FROM (
    SELECT 'supplier_email' AS check_name, supplier_email AS key_value, supplier_id AS id
    FROM shop_supplier
    UNION ALL SELECT 'customer_email', lower(customer_email), customer_id FROM shop_customer
    UNION ALL SELECT 'stock_pair', product_sku || '|' || supplier_id, id FROM shop_product_supplier
    UNION ALL SELECT if(folder = 'suppliers', 'supplier_document', 'history_document'),
        email, line_no
              FROM keyed_documents
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING copies > 1
