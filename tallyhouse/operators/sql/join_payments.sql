-- uses: clean_orders, payment_rollup
SELECT order_id, customer_id, order_status, payment_type, payment_installments, total_payment
FROM clean_orders LEFT JOIN payment_rollup USING (order_id)
