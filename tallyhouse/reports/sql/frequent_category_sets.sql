-- uses: clean_products
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, category_en
    FROM order_items JOIN clean_products USING (product_id)
    WHERE order_id IS NOT NULL AND category_en <> 'Unknown'
), baskets AS (
    SELECT DISTINCT order_id FROM members
), found(order_id, chosen) AS (
    SELECT order_id, []::VARCHAR[] FROM baskets
    UNION ALL
    SELECT order_id, list_append(chosen, category_en)
    FROM found JOIN members USING (order_id)
    WHERE len(chosen) = 0 OR category_en > chosen[-1]
    QUALIFY count(*) OVER (PARTITION BY chosen, category_en) >= greatest(5, (SELECT count(*) / 500 FROM baskets))
)
SELECT array_to_string(chosen, ' | ') AS categories, len(chosen)::INT AS set_size, count(*) AS order_count,
    count(*) / (SELECT count(*) FROM baskets) AS support
FROM found
WHERE len(chosen) > 0
GROUP BY chosen
