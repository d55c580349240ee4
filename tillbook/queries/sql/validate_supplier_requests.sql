-- uses: requests
SELECT seq, verb, errors = '' AS is_valid, errors
FROM (
    SELECT seq, verb, CASE WHEN verb = 'create' THEN '' END AS if_null, concat_ws(',',
        CASE WHEN coalesce(supplier_email, if_null) SIMILAR TO blank THEN 'email_required'
             WHEN supplier_email NOT SIMILAR TO email_form THEN 'email_invalid' END,
        CASE WHEN coalesce(supplier_name, if_null) SIMILAR TO blank THEN 'name_required' END
        ) AS errors
    FROM requests
    WHERE entity = 'supplier' AND verb IN ('create', 'update')
)
