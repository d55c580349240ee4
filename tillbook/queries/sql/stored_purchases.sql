-- uses: stored_histories
-- Numbers stay JSON text, in which a quoted number no longer casts.
SELECT customer_email, place, texts[1] AS transaction_id, texts[2] AS day, texts[3] AS product_sku,
       texts[4] AS product_name, json_extract(item, 'quantity')::VARCHAR AS quantity,
       json_extract(item, 'unit_price')::VARCHAR AS unit_price,
       json_extract(item, 'total_line_value')::VARCHAR AS total_line_value
FROM (
    SELECT *, [if(json_type(item, '$.' || name) = 'VARCHAR', item ->> ('$.' || name), NULL)
               FOR name IN ['transaction_id', 'date', 'product_sku', 'product_name']] AS texts
    FROM (SELECT customer_email, generate_subscripts(items, 1) AS place, unnest(items) AS item
          FROM stored_histories)
)
WHERE json_type(item) = 'OBJECT'
