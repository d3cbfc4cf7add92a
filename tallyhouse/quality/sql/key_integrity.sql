WITH links(child_table, key_column, parent_table) AS (
    VALUES ('order_items', 'order_id', 'shop_orders'), ('payments', 'order_id', 'shop_orders'),
        ('reviews', 'order_id', 'shop_orders'), ('order_items', 'product_id', 'products'),
        ('order_items', 'seller_id', 'sellers'), ('shop_orders', 'customer_id', 'customers'),
        ('products', 'product_category_name', 'category_translation')
), cells(tab, col, id) AS (
    SELECT 'order_items', 'order_id', order_id FROM order_items
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM order_items
    UNION ALL SELECT 'payments', 'order_id', order_id FROM payments
    UNION ALL SELECT 'reviews', 'order_id', order_id FROM reviews
    UNION ALL SELECT 'shop_orders', 'order_id', order_id FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders
    UNION ALL SELECT 'customers', 'customer_id', customer_id FROM customers
    UNION ALL SELECT 'sellers', 'seller_id', seller_id FROM sellers
    UNION ALL SELECT 'products', 'product_id', product_id FROM products
    UNION ALL SELECT 'products', 'product_category_name', product_category_name FROM products
    UNION ALL SELECT 'category_translation', 'product_category_name', product_category_name FROM category_translation
), counted AS (
    SELECT *, count(*) AS n FROM cells GROUP BY ALL
)
SELECT child_table, key_column, parent_table, count(c.tab) AS child_rows,
    count(c.tab) - count(c.id) AS null_keys,
    count(c.id) - count(p.id) AS orphan_rows,
    count(*) FILTER (p.n > 1) AS multiplied_rows,
    (SELECT count(id) FROM counted WHERE tab = parent_table AND col = key_column AND n > 1) AS repeated_parent_keys,
    (SELECT count(*) FROM cells WHERE tab = parent_table AND col = key_column AND id IS NULL) AS null_parent_keys
FROM links
LEFT JOIN cells c ON c.tab = child_table AND c.col = key_column
LEFT JOIN counted p ON p.tab = parent_table AND p.col = key_column AND p.id = c.id
GROUP BY child_table, key_column, parent_table
