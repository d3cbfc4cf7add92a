-- uses: timed_orders, clean_order_items, clean_products, payment_rollup, review_rollup, stored_rate
SELECT o.* EXCLUDE (delivery_days, estimated_days, on_time),
    i.* EXCLUDE (order_id),
    coalesce(category_en, 'Unknown') AS category_en, product_weight_g,
    customer_city, customer_state,
    payment_type, payment_installments, total_payment, review_score,
    delivery_days, estimated_days, on_time,
    round_even(item_revenue * (FROM stored_rate) * 100, 0) / 100 AS item_revenue_usd,
    round_even(price * (FROM stored_rate) * 100, 0) / 100 AS price_usd
FROM timed_orders o
LEFT JOIN clean_order_items i ON o.order_id IS NOT DISTINCT FROM i.order_id
LEFT JOIN clean_products p ON i.product_id IS NOT DISTINCT FROM p.product_id
LEFT JOIN customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
LEFT JOIN payment_rollup pay ON o.order_id = pay.order_id
LEFT JOIN review_rollup r ON o.order_id = r.order_id
