-- uses: requests
WITH suppliers AS (
    SELECT *, row_number() OVER (PARTITION BY supplier_email ORDER BY supplier_id) AS place,
           (SELECT count(*) FROM shop_product_supplier held
               WHERE held.supplier_id = own.supplier_id)
               AS orphaned_stock_rows
    FROM shop_supplier own
), deletes AS (
    SELECT seq, path_key, row_number() OVER (PARTITION BY path_key ORDER BY seq) AS attempt
    FROM requests WHERE entity = 'supplier' AND verb = 'delete'
)
SELECT seq, if(supplier_id IS NULL, 'not_found', 'deleted') AS outcome, suppliers.* EXCLUDE (place)
FROM deletes LEFT JOIN suppliers ON path_key = supplier_email AND attempt = place
