-- uses: requests
SELECT seq, verb, errors = '' AS is_valid, errors
FROM (
    SELECT seq, verb, CASE verb
        WHEN 'create' THEN concat_ws(',',
            CASE WHEN coalesce(sku, '') SIMILAR TO blank THEN 'sku_required' END,
            CASE WHEN coalesce(product_name, '') SIMILAR TO blank THEN 'name_required' END,
            CASE WHEN coalesce(asked.category_id, 0) = 0 THEN 'category_required'
                 WHEN known.category_id IS NULL THEN 'category_unknown' END,
            CASE WHEN unit_price IS NULL THEN 'price_required'
                 WHEN unit_price < 0 THEN 'price_negative' END)
        ELSE concat_ws(',',
            CASE WHEN product_name SIMILAR TO blank THEN 'name_blank' END,
            CASE WHEN asked.category_id IS DISTINCT FROM known.category_id
                 THEN 'category_unknown' END,
            CASE WHEN unit_price < 0 THEN 'price_negative' END)
        END AS errors
    FROM requests asked LEFT JOIN shop_category known ON asked.category_id = known.category_id
    WHERE entity = 'product' AND verb IN ('create', 'update')
)
