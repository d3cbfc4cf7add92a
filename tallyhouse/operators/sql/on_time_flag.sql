-- uses: timed_orders
SELECT order_id, order_status, on_time FROM timed_orders
