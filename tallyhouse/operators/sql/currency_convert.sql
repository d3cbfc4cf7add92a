-- uses: clean_order_items, stored_rate
SELECT order_id, order_item_id, product_id,
    (FROM stored_rate) AS rate,
    round_even(item_revenue * (FROM stored_rate) * 100, 0) / 100 AS item_revenue_usd,
    round_even(price * (FROM stored_rate) * 100, 0) / 100 AS price_usd
FROM clean_order_items
