SELECT *, NULL::BIGINT AS last_seq FROM shop_sale_product ANTI JOIN line_changes USING (line_id)
UNION ALL
SELECT line_id, new_row.sale, new_row.product_sku, new_row.amount, new_row.sub_total, seq
FROM (SELECT DISTINCT ON (line_id) * FROM line_changes ORDER BY seq DESC)
WHERE op <> 'delete' AND new_row IS NOT NULL
