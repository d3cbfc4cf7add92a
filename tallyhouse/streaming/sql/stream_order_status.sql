SELECT order_id, last(order_status ORDER BY changed_at, update_id) AS order_status,
    min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at,
    count(DISTINCT update_id) AS update_count,
    coalesce(bool_or(order_status = 'delivered'), false) AS was_delivered
FROM order_updates
WHERE order_id IS NOT NULL
GROUP BY order_id
