WITH per_sale AS (
    SELECT transaction_id, datesale, total,
           customer IN (SELECT customer_id FROM shop_customer) AS has_customer,
           coalesce(sum(sub_total), 0) AS of_lines,
           coalesce(sum(sub_total)
                    FILTER (product_sku IN (SELECT product_sku FROM shop_product)), 0)
               AS of_products
    FROM shop_sale FULL JOIN shop_sale_product ON sale = transaction_id
    GROUP BY transaction_id, datesale, total, customer
)
SELECT CASE WHEN transaction_id IS NULL THEN 'no_sale'
            ELSE coalesce(strftime(datesale, '%Y-%m'), 'undated') END AS period,
       count(transaction_id) AS sale_count,
       count(transaction_id) FILTER (total IS DISTINCT FROM of_lines) AS stale_sales,
       coalesce(sum(total), 0) AS header_revenue,
       coalesce(sum(total) FILTER (has_customer), 0) AS customer_revenue,
       sum(of_lines) AS line_revenue, sum(of_products) AS product_revenue
FROM per_sale
GROUP BY 1
