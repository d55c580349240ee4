-- uses: requests, validate_customer_requests
SELECT *, false AS is_new FROM shop_customer
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM shop_customer) + row_number() OVER (ORDER BY seq),
       customer_name, customer_email, nullif(customer_phone, ''), nullif(customer_address, ''),
       nullif(city, 0), true
FROM (
    SELECT DISTINCT ON (lower(asked.customer_email)) asked.*
    FROM requests asked
    JOIN validate_customer_requests USING (seq, verb)
    ANTI JOIN shop_customer known ON lower(asked.customer_email) = lower(known.customer_email)
    WHERE verb = 'create' AND is_valid
    ORDER BY seq
)
