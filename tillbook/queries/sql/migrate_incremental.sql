-- uses: usable_ledger, resolve_ledger_keys, load_products, table_figures
WITH new_products AS (
    FROM load_products ANTI JOIN shop_product USING (product_sku)
), new_stock AS (
    SELECT product_sku, quantity
    FROM (SELECT DISTINCT ON (product_sku, supplier_email) * FROM usable_ledger ORDER BY seq) firsts
    JOIN resolve_ledger_keys ON entity = 'supplier' AND key_value = supplier_email
    WHERE NOT EXISTS (FROM shop_product_supplier held
                      WHERE held.product_sku = firsts.product_sku AND supplier_id = entity_id)
), revalued AS (
    SELECT coalesce(quantity * unit_price::DECIMAL(38, 3), 0) - coalesce(total_line_value, 0)
        AS gain
    FROM (FROM new_stock UNION ALL BY NAME
          FROM shop_product_supplier SEMI JOIN new_stock USING (product_sku))
    JOIN (FROM shop_product UNION ALL FROM new_products) USING (product_sku)
), growth AS (
    SELECT 'shop_' || entity AS table_name, count(*) AS added, 0::DECIMAL(38, 3) AS gain
    FROM resolve_ledger_keys WHERE is_new GROUP BY entity
    UNION ALL SELECT 'shop_product', count(*), sum(unit_price) FROM new_products
    UNION ALL SELECT 'shop_product_supplier', count(*), 0 FROM new_stock
    UNION ALL SELECT 'shop_product_supplier', 0, sum(gain) FROM revalued
    UNION ALL SELECT 'shop_sale_product', count(*), sum(total_line_value) FROM usable_ledger
    UNION ALL SELECT 'shop_sale', count(DISTINCT transaction_id), 0
              FROM usable_ledger ANTI JOIN shop_sale USING (transaction_id)
    UNION ALL SELECT 'shop_sale', 0, sum(total_line_value) FROM usable_ledger
    UNION ALL SELECT 'shop_sale', 0, sum(sub_total)
              FROM shop_sale_product SEMI JOIN usable_ledger ON sale = transaction_id
    UNION ALL SELECT 'shop_sale', 0, -sum(total)
              FROM shop_sale SEMI JOIN usable_ledger USING (transaction_id)
)
SELECT table_name, row_count AS rows_before, coalesce(sum(added), 0)::BIGINT AS rows_added,
       money_sum + coalesce(sum(gain), 0) AS money_after
FROM table_figures LEFT JOIN growth USING (table_name)
GROUP BY table_name, row_count, money_sum
