-- uses: usable_ledger
SELECT row_number() OVER (ORDER BY min(seq)) AS category_id, product_category AS category_name
FROM usable_ledger
GROUP BY product_category
