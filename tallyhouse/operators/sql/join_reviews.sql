-- uses: clean_orders, review_rollup
SELECT order_id, customer_id, order_status, review_score
FROM clean_orders LEFT JOIN review_rollup USING (order_id)
