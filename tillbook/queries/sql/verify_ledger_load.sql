-- uses: usable_ledger
WITH listed AS (SELECT transaction_id, product_sku, quantity, total_line_value FROM usable_ledger),
kept AS (SELECT sale AS transaction_id, product_sku, amount, sub_total FROM shop_sale_product),
missing AS (SELECT transaction_id, count(*) AS n FROM (FROM listed EXCEPT ALL FROM kept) GROUP BY 1),
extra AS (SELECT transaction_id, count(*) AS n FROM (FROM kept EXCEPT ALL FROM listed) GROUP BY 1),
sales AS (
    SELECT transaction_id, first(sale_date ORDER BY seq) AS sale_date,
           first(customer_email ORDER BY seq) AS email, sum(total_line_value) AS ledger_total
    FROM usable_ledger GROUP BY 1
), compared AS (
    SELECT transaction_id, coalesce(missing.n, 0) AS missing_lines,
           coalesce(extra.n, 0) AS extra_lines,
           concat_ws(',', if(sale_date = datesale, NULL, 'date'),
                     if(email = customer_email, NULL, 'customer'),
                     if(missing_lines + extra_lines = 0, NULL, 'lines'),
                     if(ledger_total = total, NULL, 'total')) AS differences
    FROM sales JOIN shop_sale USING (transaction_id)
    LEFT JOIN missing USING (transaction_id) LEFT JOIN extra USING (transaction_id)
    LEFT JOIN shop_customer ON customer = customer_id
)
SELECT transaction_id,
       CASE WHEN differences = '' THEN 'equal' WHEN differences <> '' THEN 'different'
            WHEN ledger_total IS NULL THEN 'stored_only' ELSE 'ledger_only' END AS status,
       differences, missing_lines, extra_lines, ledger_total, total AS stored_total
FROM sales FULL JOIN shop_sale USING (transaction_id) LEFT JOIN compared USING (transaction_id)
