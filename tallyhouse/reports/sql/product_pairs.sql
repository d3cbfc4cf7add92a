-- Every two different products that share a basket, both ways.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.baskets AS orders_a, b.baskets AS orders_b
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
