-- uses: delivered_filter
WITH sold AS (
    SELECT category_en AS category, product_id, order_year, count(*) AS q, sum(price) AS g,
        sum(freight_value) AS f, sum(item_revenue) AS r
    FROM delivered_filter
    WHERE product_id IS NOT NULL
    GROUP BY ALL
),
earlier AS (
    SELECT category, product_id, order_year + 1 AS order_year, q AS q0, g AS g0, f AS f0, r AS r0 FROM sold
),
causes AS (
    SELECT category, order_year,
        sum((q - q0) * g0 / q0) AS volume_brl,
        sum(g - q * g0 / q0) AS price_brl,
        sum(g) FILTER (q0 IS NULL) AS new_brl,
        sum(-g0) FILTER (q IS NULL) AS lapsed_brl,
        sum(coalesce(f, 0) - coalesce(f0, 0)) AS freight_brl,
        sum(coalesce(r, 0) - coalesce(r0, 0)) AS change_brl
    FROM sold FULL JOIN earlier USING (category, product_id, order_year)
    GROUP BY ALL
)
SELECT category, order_year, if(abs(COLUMNS('_brl')) > 1e-6, COLUMNS('_brl'), 0)
FROM causes
WHERE order_year > (SELECT min(order_year) FROM sold) AND order_year <= (SELECT max(order_year) FROM sold)
