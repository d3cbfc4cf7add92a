-- uses: product_pairs
WITH RECURSIVE links AS (
    FROM product_pairs WHERE pair_orders >= 2 AND 20 * pair_orders >= greatest(orders_a, orders_b)
), reached(product_id, origin) AS (
    SELECT product_a, product_a FROM links GROUP BY product_a HAVING product_a < min(product_b)
    UNION
    SELECT product_b, origin FROM reached JOIN links ON product_a = product_id
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id
