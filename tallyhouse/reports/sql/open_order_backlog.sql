-- uses: order_summary
SELECT customer_state AS state, midnight::DATE AS backlog_date, count(*) AS open_orders,
    count(*) FILTER (midnight > estimated_at) AS overdue_orders
FROM (
    SELECT *, unnest(generate_series(purchased_at::DATE, delivered_at::DATE, INTERVAL 1 DAY)) AS midnight
    FROM order_summary
    WHERE is_delivered AND customer_state IS NOT NULL
)
WHERE midnight >= purchased_at AND midnight < delivered_at
GROUP BY ALL
