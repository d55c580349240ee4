-- uses: keyed_documents
SELECT line_no,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN email IN (SELECT supplier_email FROM shop_supplier)
              OR line_no > min(line_no) OVER (PARTITION BY email, is_valid) THEN 'duplicate'
            ELSE 'inserted' END AS outcome,
       if(is_valid, email, NULL) AS supplier_email,
       if(is_valid, len(items), NULL)::INTEGER AS product_count
FROM keyed_documents
WHERE folder = 'suppliers'
