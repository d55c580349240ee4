-- uses: requests, validate_supplier_requests
WITH matched AS (
    SELECT seq, supplier_id, supplier_email, supplier_name,
           nullif(supplier_email, path_key) AS claim
    FROM requests
    JOIN validate_supplier_requests USING (seq, verb)
    JOIN (SELECT supplier_email AS path_key, min(supplier_id) AS supplier_id
          FROM shop_supplier GROUP BY ALL) USING (path_key)
    WHERE verb = 'update' AND is_valid
), judged AS (
    SELECT *, claim IS NOT NULL
              AND (EXISTS (FROM shop_supplier held WHERE held.supplier_email = claim)
                   OR supplier_id <> first(supplier_id) OVER (PARTITION BY claim ORDER BY seq))
              AS refused
    FROM matched
)
SELECT supplier_id,
       coalesce(arg_max(new.supplier_name, seq) FILTER (NOT refused), any_value(old.supplier_name))
           AS supplier_name,
       coalesce(arg_max(new.supplier_email, seq) FILTER (NOT refused),
                any_value(old.supplier_email)) AS supplier_email,
       count(*) FILTER (NOT refused) AS patches_applied,
       count(*) FILTER (refused) AS patches_refused
FROM shop_supplier old LEFT JOIN judged new USING (supplier_id)
GROUP BY supplier_id
