-- uses: requests, validate_supplier_requests
SELECT *, false AS is_new FROM shop_supplier
UNION ALL
SELECT (SELECT coalesce(max(supplier_id), 0) FROM shop_supplier) + row_number() OVER (ORDER BY seq),
       supplier_name, supplier_email, true
FROM (
    SELECT DISTINCT ON (supplier_email) *
    FROM requests
    JOIN validate_supplier_requests USING (seq, verb)
    ANTI JOIN shop_supplier USING (supplier_email)
    WHERE verb = 'create' AND is_valid
    ORDER BY seq
)
