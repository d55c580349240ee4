-- uses: customer_totals
SELECT customer_id, customer_email, customer_name, total_transactions, total_items_purchased,
       inflated AS total_spent, inflated - right_total AS overstated_by,
       row_number() OVER (ORDER BY inflated DESC, customer_id) AS rank_no
FROM (
    SELECT customer_id, customer_email, customer_name, total_transactions, total_items_purchased,
           total_spent AS right_total, coalesce(sum(total), 0) AS inflated
    FROM customer_totals
    LEFT JOIN shop_sale ON customer = customer_id
    LEFT JOIN shop_sale_product ON sale = transaction_id
    GROUP BY ALL
)
