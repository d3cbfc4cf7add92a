-- uses: payment_rollup
FROM payment_rollup JOIN (SELECT order_id, count(*) AS line_count FROM payments GROUP BY ALL) USING (order_id)
