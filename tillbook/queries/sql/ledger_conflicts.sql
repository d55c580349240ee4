-- uses: usable_ledger
WITH statements AS (
    SELECT seq, unnest([
        ['product_sku', product_sku, 'product_name', product_name],
        ['product_sku', product_sku, 'product_category', product_category],
        ['product_sku', product_sku, 'unit_price', unit_price::VARCHAR],
        ['customer_email', customer_email, 'customer_name', customer_name],
        ['customer_email', customer_email, 'customer_address', customer_address],
        ['customer_email', customer_email, 'customer_phone', customer_phone],
        ['supplier_email', supplier_email, 'supplier_name', supplier_name],
        ['transaction_id', transaction_id, 'sale_date', sale_date::VARCHAR],
        ['transaction_id', transaction_id, 'customer_email', customer_email]]) AS said
    FROM usable_ledger
), compared AS (
    SELECT said[1] AS key_column, said[2] AS key_value, said[3] AS attribute, said[4] AS stated,
           first(said[4]) OVER (PARTITION BY said[1:3] ORDER BY seq) AS kept_value
    FROM statements
)
SELECT key_column, key_value, attribute, count(DISTINCT stated) AS distinct_values, kept_value,
       count(*) FILTER (stated <> kept_value) AS rows_overruled
FROM compared
GROUP BY ALL
HAVING distinct_values > 1
