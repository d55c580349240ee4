-- uses: usable_ledger
SELECT seq AS line_id, transaction_id AS sale, product_sku, quantity AS amount,
       total_line_value AS sub_total
FROM usable_ledger
