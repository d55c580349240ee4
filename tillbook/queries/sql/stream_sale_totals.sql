-- uses: merge_line_changes
SELECT transaction_id, count(line_id) AS line_count, coalesce(sum(sub_total), 0) AS total
FROM shop_sale LEFT JOIN merge_line_changes ON sale = transaction_id
WHERE transaction_id IN (SELECT unnest([old_row.sale, new_row.sale]) FROM line_changes)
GROUP BY transaction_id
