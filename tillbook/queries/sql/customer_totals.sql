SELECT *, row_number() OVER (ORDER BY total_spent DESC, customer_id) AS rank_no
FROM (
    SELECT customer_id, customer_email, customer_name, count(transaction_id) AS total_transactions,
           coalesce(sum(units), 0)::BIGINT AS total_items_purchased,
           coalesce(sum(total), 0) AS total_spent
    FROM shop_customer
    LEFT JOIN shop_sale ON customer = customer_id
    LEFT JOIN (SELECT sale, sum(amount) AS units FROM shop_sale_product GROUP BY sale)
        ON sale = transaction_id
    GROUP BY ALL
)
