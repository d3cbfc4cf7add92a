-- uses: clean_orders, clean_order_items
SELECT o.order_id, customer_id, order_status, order_item_id, product_id, item_revenue
FROM clean_orders o LEFT JOIN clean_order_items i ON o.order_id IS NOT DISTINCT FROM i.order_id
