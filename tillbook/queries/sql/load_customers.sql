-- uses: usable_ledger, load_cities
SELECT row_number() OVER (ORDER BY seq) AS customer_id, customer_name, customer_email,
       customer_phone, customer_address, city_id AS city
FROM (SELECT DISTINCT ON (customer_email) * FROM usable_ledger ORDER BY seq)
JOIN load_cities USING (city_name)
