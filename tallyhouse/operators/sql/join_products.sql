-- uses: clean_order_items, clean_products
SELECT order_id, order_item_id, i.product_id, coalesce(category_en, 'Unknown') AS category_en, product_weight_g
FROM clean_order_items i LEFT JOIN clean_products p ON i.product_id IS NOT DISTINCT FROM p.product_id
