-- uses: order_summary, clean_order_items
WITH shipments AS (
    SELECT seller_state, customer_state, order_id, is_late, epoch(delivered_at - shipped_at) / 86400 AS transit,
        sum(freight_value) AS freight
    FROM (SELECT DISTINCT * FROM clean_order_items)
    JOIN order_summary USING (order_id)
    JOIN (SELECT seller_id, min(seller_state) AS seller_state FROM sellers GROUP BY ALL) USING (seller_id)
    WHERE is_delivered AND seller_state IS NOT NULL AND customer_state IS NOT NULL
    GROUP BY ALL
)
SELECT seller_state, customer_state, round(sum(freight), 2) AS freight_brl, count(*) AS order_count,
    avg(is_late::INT) AS late_share, avg(transit) FILTER (transit >= 0) AS avg_transit_days
FROM shipments
GROUP BY ALL
