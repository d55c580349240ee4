SELECT (SELECT count(*) FROM shop_product) AS total_products,
       (SELECT count(*) FROM shop_customer) AS total_customers,
       count(*) AS total_sales, coalesce(sum(total), 0) AS total_revenue
FROM shop_sale JOIN shop_customer ON customer = customer_id
