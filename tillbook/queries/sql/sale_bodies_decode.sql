-- uses: json_lines
WITH bodies AS (
    SELECT line_no, doc, json_extract(doc, '$.products[*]') AS listed,
           [{'sku': if(json_type(item, 'sku') = 'VARCHAR', item ->> 'sku', NULL),
             'quantity': if(try_cast(json_extract(item, 'quantity')::VARCHAR AS DOUBLE) % 1 = 0,
                            try_cast(item ->> 'quantity' AS INTEGER), NULL)}
            FOR item IN listed] AS products,
           CASE WHEN doc IS NULL THEN 'not_object'
                WHEN json_type(doc, 'customer_email') IS DISTINCT FROM 'VARCHAR' THEN 'email_type'
                WHEN json_type(doc, 'products') IS DISTINCT FROM 'ARRAY' THEN 'products_type' END
               AS problem
    FROM json_lines
    WHERE folder = 'sale_bodies'
), good AS (
    SELECT line_no, 'ok' AS status, (doc ->> 'customer_email') AS customer_email,
           len(products)::INTEGER AS items_count,
           coalesce(list_sum([item.quantity FOR item IN products]), 0)::BIGINT AS total_quantity,
           to_json({'customer_email': customer_email, 'products': products})::VARCHAR AS body
    FROM bodies
    WHERE problem IS NULL
      AND len([item FOR item IN products IF item.sku IS NULL OR item.quantity IS NULL]) = 0
)
SELECT line_no, coalesce(status, problem, 'item_type') AS status, customer_email, items_count,
       total_quantity, body
FROM bodies LEFT JOIN good USING (line_no)
