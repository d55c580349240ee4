-- uses: requests, sale_items, validate_sale_requests
WITH sums AS (
    SELECT seq, count(*)::INTEGER AS items_count, count(*) > count(product_sku) AS lacks_product,
           sum(requested * coalesce(unit_price, 0)::DECIMAL(38, 3)) AS total
    FROM sale_items LEFT JOIN shop_product ON sku = product_sku
    GROUP BY seq
), judged AS (
    SELECT seq, received_at::DATE AS sale_date, items_count, total, buyer AS customer_id,
           CASE WHEN NOT is_valid THEN 'invalid' WHEN buyer IS NULL THEN 'unknown_customer'
                WHEN lacks_product THEN 'unknown_product' ELSE 'priced' END AS outcome
    FROM validate_sale_requests
    JOIN requests USING (seq)
    LEFT JOIN sums USING (seq)
    LEFT JOIN (SELECT lower(customer_email) AS email_key, min(customer_id) AS buyer
               FROM shop_customer GROUP BY ALL) ON lower(customer_email) = email_key
)
SELECT seq, judged.outcome, priced.customer_id, priced.sale_date, priced.items_count, priced.total
FROM judged LEFT JOIN (FROM judged WHERE outcome = 'priced') priced USING (seq)
