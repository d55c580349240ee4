-- uses: usable_ledger
SELECT row_number() OVER (ORDER BY min(seq)) AS city_id, city_name
FROM usable_ledger
GROUP BY city_name
