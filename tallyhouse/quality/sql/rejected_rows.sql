FROM (
    SELECT 'shop_orders' AS table_name, order_id,
        CASE
            WHEN order_purchase_timestamp IS NULL THEN 'missing_purchase_time'
            WHEN strftime(try_cast(order_purchase_timestamp AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                IS DISTINCT FROM order_purchase_timestamp THEN 'bad_purchase_time'
        END AS reason
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', order_id,
        CASE
            WHEN price IS NULL OR isnan(price) THEN 'missing_price'
            WHEN freight_value IS NULL OR isnan(freight_value) THEN 'missing_freight'
            WHEN price <= 0 THEN 'nonpositive_price'
        END
    FROM order_items
    UNION ALL
    SELECT 'reviews', order_id,
        CASE
            WHEN review_score IS NULL OR isnan(review_score) THEN 'missing_score'
            WHEN review_score NOT BETWEEN 1 AND 5 THEN 'score_out_of_range'
            WHEN order_id IS NULL THEN 'missing_order_id'
        END
    FROM reviews
    UNION ALL
    SELECT 'payments', order_id, 'missing_order_id' FROM payments WHERE order_id IS NULL
)
WHERE reason IS NOT NULL
