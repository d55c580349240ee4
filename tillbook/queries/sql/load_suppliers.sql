-- uses: usable_ledger
SELECT row_number() OVER (ORDER BY seq) AS supplier_id, supplier_name, supplier_email
FROM (SELECT DISTINCT ON (supplier_email) * FROM usable_ledger ORDER BY seq)
