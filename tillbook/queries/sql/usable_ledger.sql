-- uses: ledger_typed
SELECT * EXCLUDE (errors, usable),
       coalesce(nullif(string_split(customer_address, ' ')[-1], ''), 'Unknown') AS city_name
FROM ledger_typed
WHERE usable
