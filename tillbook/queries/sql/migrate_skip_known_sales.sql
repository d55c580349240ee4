-- uses: usable_ledger
WITH stored_lines AS (
    SELECT sale AS transaction_id, count(*) AS n, sum(sub_total) AS worth
    FROM shop_sale_product GROUP BY sale
)
SELECT transaction_id, datesale, customer_email, total::DECIMAL(38, 3) AS total,
       coalesce(n, 0) AS line_count, false AS is_new
FROM shop_sale
LEFT JOIN shop_customer ON customer = customer_id
LEFT JOIN stored_lines USING (transaction_id)
UNION ALL
SELECT transaction_id, arg_min(sale_date, seq), arg_min(customer_email, seq),
       sum(total_line_value) + coalesce(max(worth), 0), count(*) + coalesce(max(n), 0), true
FROM usable_ledger
ANTI JOIN shop_sale USING (transaction_id)
LEFT JOIN stored_lines USING (transaction_id)
GROUP BY transaction_id
