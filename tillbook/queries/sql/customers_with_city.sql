SELECT account.*, city_name FROM shop_customer account LEFT JOIN shop_city ON city = city_id
