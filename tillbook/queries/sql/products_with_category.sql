SELECT product.*, category_name
FROM shop_product product LEFT JOIN shop_category ON product_category = category_id
