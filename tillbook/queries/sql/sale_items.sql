-- uses: requests
SELECT seq, generate_subscripts(products, 1)::INTEGER AS item_no, unnest(products).sku AS sku,
       unnest(products).quantity AS requested, blank
FROM requests
WHERE entity = 'sale' AND verb = 'create'
