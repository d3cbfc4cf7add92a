SELECT *,
    price + freight_value AS item_revenue,
    round_even(freight_value / nullif(price + freight_value, 0) * 100 * 100, 0) / 100 AS shipping_pct
FROM order_items
WHERE price > 0 AND NOT isnan(price) AND NOT isnan(freight_value)
