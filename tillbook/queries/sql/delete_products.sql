-- uses: requests
WITH products AS (
    SELECT product_sku,
           (SELECT count(*) FROM shop_sale_product line WHERE line.product_sku = own.product_sku)
               AS line_count,
           (SELECT count(*) FROM shop_product_supplier held
               WHERE held.product_sku = own.product_sku)
               AS stock_rows
    FROM shop_product own
), deletes AS (
    SELECT seq, path_key, row_number() OVER (PARTITION BY path_key ORDER BY seq) AS attempt
    FROM requests WHERE entity = 'product' AND verb = 'delete'
)
SELECT seq,
       CASE WHEN product_sku IS NULL THEN 'not_found'
            WHEN line_count + stock_rows > 0 THEN 'referenced' ELSE 'deleted' END AS outcome,
       products.*
FROM deletes
LEFT JOIN products ON path_key = product_sku AND (attempt = 1 OR line_count + stock_rows > 0)
