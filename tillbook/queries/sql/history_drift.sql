-- uses: stored_histories, stored_purchases, history_from_tables
WITH rebuilt AS (
    SELECT customer_email, transaction_id, product_sku, quantity::DECIMAL(38, 12),
           total_line_value::DECIMAL(38, 12)
    FROM history_from_tables WHERE item_no > 0
), kept AS (
    SELECT customer_email, transaction_id, product_sku, try_cast(quantity AS DECIMAL(38, 12)),
           try_cast(total_line_value AS DECIMAL(38, 12))
    FROM stored_purchases
), tallies(customer_email, missing, extra) AS (
    SELECT customer_email, 1, 0 FROM (FROM rebuilt EXCEPT ALL FROM kept)
    UNION ALL SELECT customer_email, 0, 1 FROM (FROM kept EXCEPT ALL FROM rebuilt)
    UNION ALL SELECT customer_email, 0, 0 FROM rebuilt
    UNION ALL SELECT customer_email, 0, 0 FROM stored_histories
)
SELECT customer_email,
       CASE WHEN customer_email NOT IN (SELECT customer_email FROM stored_histories) THEN 'missing'
            WHEN customer_email NOT IN (SELECT customer_email FROM history_from_tables)
                THEN 'orphan'
            WHEN sum(missing + extra) > 0 THEN 'stale' ELSE 'current' END AS status,
       sum(missing)::BIGINT AS missing_items, sum(extra)::BIGINT AS extra_items
FROM tallies
GROUP BY customer_email
