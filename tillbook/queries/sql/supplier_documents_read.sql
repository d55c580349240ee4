-- uses: keyed_documents
SELECT line_no, coalesce(item_no, 0)::INTEGER AS item_no, email AS supplier_email,
       holder_name AS supplier_name,
       if(json_type(item, 'product_sku') = 'VARCHAR', item ->> 'product_sku', NULL) AS product_sku,
       if(json_type(item, 'product_name') = 'VARCHAR', item ->> 'product_name', NULL)
           AS product_name,
       if(json_type(item, 'product_category') = 'VARCHAR', item ->> 'product_category', NULL)
           AS product_category
FROM keyed_documents
LEFT JOIN (SELECT line_no, generate_subscripts(items, 1) AS item_no, unnest(items) AS item
           FROM keyed_documents) USING (line_no)
WHERE folder = 'suppliers' AND doc IS NOT NULL
