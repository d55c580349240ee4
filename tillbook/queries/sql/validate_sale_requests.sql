-- uses: requests, sale_items
WITH item_errors AS (
    SELECT seq, string_agg(nullif(concat_ws(',',
        CASE WHEN coalesce(sku, '') SIMILAR TO blank THEN 'sku_required:' || (item_no - 1) END,
        CASE WHEN coalesce(requested, 0) <= 0 THEN 'quantity_invalid:' || (item_no - 1) END
        ), ''), ',' ORDER BY item_no) AS of_items
    FROM sale_items GROUP BY seq
)
SELECT seq, errors = '' AS is_valid, errors
FROM (
    SELECT seq, concat_ws(',',
        CASE WHEN coalesce(customer_email, '') SIMILAR TO blank THEN 'email_required'
             WHEN customer_email NOT SIMILAR TO email_form THEN 'email_invalid' END,
        CASE WHEN coalesce(len(products), 0) = 0 THEN 'products_required' END,
        of_items) AS errors
    FROM requests LEFT JOIN item_errors USING (seq)
    WHERE entity = 'sale' AND verb = 'create'
)
