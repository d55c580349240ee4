-- uses: requests, validate_customer_requests
SELECT old.customer_id,
       coalesce(arg_max(new.customer_name, seq), any_value(old.customer_name)) AS customer_name,
       old.customer_email,
       coalesce(arg_max(new.customer_phone, seq), any_value(old.customer_phone)) AS customer_phone,
       coalesce(arg_max(new.customer_address, seq), any_value(old.customer_address))
           AS customer_address,
       coalesce(arg_max(new.city, seq), any_value(old.city)) AS city,
       count(seq) AS patches_matched
FROM shop_customer old
LEFT JOIN (FROM requests JOIN validate_customer_requests USING (seq, verb)
           WHERE verb = 'update' AND is_valid) new ON lower(path_key) = lower(old.customer_email)
GROUP BY ALL
