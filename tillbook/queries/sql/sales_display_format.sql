SELECT transaction_id, coalesce(nullif(customer_email, ''), '-') AS customer_text,
       coalesce(strftime(datesale, '%-d/%-m/%Y'), '-') AS date_text,
       '$' || round(coalesce(total, 0), 2)::VARCHAR AS total_text
FROM shop_sale JOIN shop_customer ON customer = customer_id
