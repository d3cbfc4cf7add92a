-- uses: order_summary
SELECT state, n AS order_count,
    spans[(50 * n + 99) // 100] AS p50_days, spans[(90 * n + 99) // 100] AS p90_days,
    spans[(99 * n + 99) // 100] AS p99_days, spans[n] AS max_days
FROM (
    SELECT customer_state AS state, count(*) AS n, list_sort(list(epoch(delivered_at - purchased_at) / 86400)) AS spans
    FROM order_summary
    WHERE is_delivered AND customer_state IS NOT NULL AND delivered_at >= purchased_at
    GROUP BY ALL
)
