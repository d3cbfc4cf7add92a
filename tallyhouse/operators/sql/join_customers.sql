-- uses: clean_orders
SELECT order_id, o.customer_id, order_status, customer_city, customer_state
FROM clean_orders o LEFT JOIN customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
