SELECT 'shop_orders' AS table_name, true AS is_stored, count(*) AS n_rows FROM shop_orders
UNION ALL SELECT 'order_items', true, count(*) FROM order_items
UNION ALL SELECT 'customers', true, count(*) FROM customers
UNION ALL SELECT 'products', true, count(*) FROM products
UNION ALL SELECT 'sellers', true, count(*) FROM sellers
UNION ALL SELECT 'payments', true, count(*) FROM payments
UNION ALL SELECT 'reviews', true, count(*) FROM reviews
UNION ALL SELECT 'category_translation', true, count(*) FROM category_translation
