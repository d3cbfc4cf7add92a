-- uses: product_pairs
SELECT *,
    pair_orders * (SELECT count(DISTINCT order_id) FROM order_items WHERE product_id IS NOT NULL)
        / (orders_a * orders_b) AS lift
FROM product_pairs
WHERE product_a < product_b AND pair_orders >= 3
