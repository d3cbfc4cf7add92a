SELECT DISTINCT order_id, review_id, review_score, delivered_at, reviewed_at
FROM (
    SELECT *, try_cast(order_delivered_customer_date AS TIMESTAMP) AS delivered_at,
        try_cast(order_estimated_delivery_date AS TIMESTAMP) AS estimated_at,
        try_cast(review_creation_date AS TIMESTAMP) AS reviewed_at
    FROM shop_orders JOIN reviews USING (order_id)
)
WHERE order_status = 'delivered' AND review_score BETWEEN 1 AND 2
    AND strftime(delivered_at, '%Y-%m-%d %H:%M:%S') = order_delivered_customer_date
    AND strftime(estimated_at, '%Y-%m-%d %H:%M:%S') = order_estimated_delivery_date
    AND strftime(reviewed_at, '%Y-%m-%d %H:%M:%S') = review_creation_date
    AND delivered_at > estimated_at AND reviewed_at BETWEEN estimated_at AND delivered_at + INTERVAL 14 DAY
