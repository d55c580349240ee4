WITH RECURSIVE handles AS (
    SELECT customer_id, ['email', lower(customer_email)] AS handle
    FROM shop_customer WHERE customer_email <> ''
    UNION ALL
    SELECT customer_id, ['phone', customer_phone]
    FROM shop_customer WHERE trim(customer_phone, '0') <> ''
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM shop_customer
    UNION
    SELECT reach.customer_id, other.customer_id
    FROM reach JOIN handles own ON own.customer_id = reached JOIN handles other USING (handle)
), members AS (
    SELECT customer_id, min(reached) AS group_id,
           (SELECT sum(total) FROM shop_sale WHERE customer = customer_id) AS spent
    FROM reach GROUP BY customer_id
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(spent) OVER (PARTITION BY group_id), 0) AS group_spent
FROM members
