-- uses: clean_order_items
SELECT order_id, order_item_id, product_id, price, median_price, price / median_price AS price_ratio
FROM clean_order_items
JOIN (
    SELECT product_id, median(price) AS median_price FROM clean_order_items GROUP BY ALL HAVING count(*) >= 5
) USING (product_id)
WHERE price_ratio > 5 OR price_ratio < 0.2
