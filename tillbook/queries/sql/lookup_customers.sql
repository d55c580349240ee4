-- uses: requests, customers_with_city
SELECT seq, verb, found.customer_id IS NOT NULL AS is_found, found.*
FROM requests asked
LEFT JOIN (SELECT lower(customer_email) AS email_key, min(customer_id) AS lowest
           FROM shop_customer GROUP BY ALL) ON lower(path_key) = email_key
LEFT JOIN customers_with_city found
    ON found.customer_id = if(verb = 'get', lowest, asked.customer_id)
WHERE entity = 'customer' AND verb IN ('get', 'get_by_id')
