-- uses: usable_ledger, load_categories
SELECT product_sku, product_name, category_id AS product_category, unit_price
FROM (SELECT DISTINCT ON (product_sku) * FROM usable_ledger ORDER BY seq) firsts
JOIN load_categories ON firsts.product_category = category_name
