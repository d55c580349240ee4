-- uses: stored_histories, stored_purchases
WITH purchases AS (
    SELECT customer_email, min(place) OVER own AS first_place, row_number() OVER own AS item_no,
           transaction_id, first(day) OVER own AS sale_date, product_sku, product_name,
           if(try_cast(quantity AS DOUBLE) % 1 = 0, try_cast(quantity AS INTEGER), NULL)
               AS quantity,
           try_cast(unit_price AS DECIMAL(18, 3)) AS unit_price,
           try_cast(total_line_value AS DECIMAL(18, 3)) AS line_total
    FROM stored_purchases
    WINDOW own AS (PARTITION BY customer_email, transaction_id ORDER BY place)
)
SELECT customer_email,
       if(item_no IS NULL, 0,
          dense_rank() OVER (PARTITION BY customer_email ORDER BY first_place))::INTEGER
           AS transaction_no,
       coalesce(item_no, 0)::INTEGER AS item_no, customer_name, transaction_id, sale_date,
       product_sku, product_name, quantity, unit_price, line_total,
       if(item_no IS NULL, NULL,
          coalesce(sum(line_total) OVER (PARTITION BY customer_email, first_place), 0))
           AS transaction_total,
       coalesce(sum(line_total) OVER (PARTITION BY customer_email), 0) AS total_spent
FROM stored_histories LEFT JOIN purchases USING (customer_email)
