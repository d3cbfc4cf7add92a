WITH reported AS (
    SELECT DISTINCT *,
        try_cast(order_delivered_customer_date AS TIMESTAMP) AS arrived,
        try_cast(order_estimated_delivery_date AS TIMESTAMP) AS promised
    FROM order_updates
    WHERE order_status = 'delivered' AND received_at <= changed_at + INTERVAL 72 HOUR
), spread AS (
    SELECT (changed_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]))::TIMESTAMP AS window_start,
        arrived <= promised
            AND strftime(arrived, '%Y-%m-%d %H:%M:%S') = order_delivered_customer_date
            AND strftime(promised, '%Y-%m-%d %H:%M:%S') = order_estimated_delivery_date AS on_time
    FROM reported
)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, count(*) AS deliveries,
    count(*) FILTER (on_time) AS on_time_count, 5 * on_time_count < 4 * deliveries AS below_target
FROM spread
GROUP BY window_start
