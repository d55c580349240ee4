SELECT *, row_number() OVER (ORDER BY datesale DESC NULLS FIRST, transaction_id) AS rank_no
FROM (
    SELECT transaction_id, customer_email, customer_name, datesale, total,
           count(product_sku) AS items_count
    FROM shop_sale
    JOIN shop_customer ON customer = customer_id
    LEFT JOIN shop_sale_product ON sale = transaction_id
    GROUP BY ALL
)
