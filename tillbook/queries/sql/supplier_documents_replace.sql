-- uses: keyed_documents
SELECT DISTINCT ON (email) email AS supplier_email, holder_name AS supplier_name,
       len(items)::INTEGER AS product_count,
       EXISTS (FROM shop_supplier known WHERE known.supplier_email = email) AS was_stored
FROM keyed_documents
WHERE folder = 'suppliers' AND is_valid
ORDER BY line_no
