-- uses: requests
SELECT seq, verb, errors = '' AS is_valid, errors
FROM (
    SELECT seq, verb, CASE verb
        WHEN 'create' THEN concat_ws(',',
            CASE WHEN coalesce(customer_email, '') SIMILAR TO blank THEN 'email_required'
                 WHEN customer_email NOT SIMILAR TO email_form THEN 'email_invalid' END,
            CASE WHEN coalesce(customer_name, '') SIMILAR TO blank THEN 'name_required' END,
            CASE WHEN city <> 0 AND city_id IS NULL THEN 'city_unknown' END)
        ELSE concat_ws(',',
            CASE WHEN customer_email SIMILAR TO blank THEN 'email_blank' END,
            CASE WHEN customer_name SIMILAR TO blank THEN 'name_blank' END,
            CASE WHEN city IS NOT NULL AND city_id IS NULL THEN 'city_unknown' END)
        END AS errors
    FROM requests LEFT JOIN shop_city ON city = city_id
    WHERE entity = 'customer' AND verb IN ('create', 'update')
)
