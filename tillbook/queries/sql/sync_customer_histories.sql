-- uses: stored_histories, stored_purchases, history_summaries
WITH rebuilt AS (
    FROM history_summaries
    WHERE lower(customer_email) IN (
        SELECT lower(customer_email) FROM api_requests WHERE entity = 'sale' AND verb = 'create')
)
SELECT customer_email,
       if(customer_email IN (SELECT customer_email FROM stored_histories), 'replaced', 'inserted')
           AS status,
       customer_name, item_count, total_value
FROM rebuilt
UNION ALL
SELECT customer_email, 'kept', customer_name, len(items),
       coalesce(sum(try_cast(total_line_value AS DECIMAL(38, 3))), 0)
FROM stored_histories
ANTI JOIN rebuilt USING (customer_email)
LEFT JOIN stored_purchases USING (customer_email)
GROUP BY ALL
