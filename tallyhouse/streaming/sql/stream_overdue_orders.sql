-- uses: latest_updates
SELECT order_id, customer_id, order_status, estimated_at,
    floor(epoch(clock - estimated_at) / 86400)::INT AS overdue_days
FROM (
    SELECT *, try_cast(order_estimated_delivery_date AS TIMESTAMP) AS estimated_at,
        (SELECT max(changed_at) FROM order_updates) AS clock
    FROM latest_updates
)
WHERE strftime(estimated_at, '%Y-%m-%d %H:%M:%S') = order_estimated_delivery_date AND estimated_at < clock
    AND coalesce(order_status NOT IN ('delivered', 'cancelled', 'unavailable'), true)
