-- uses: order_summary
SELECT year(purchased_at)::INT AS order_year, is_late, count(*) AS order_count, count(next_at) AS followed_count,
    count(next_at) / count(*) AS followed_share, avg(epoch(next_at - delivered_at) / 86400) AS avg_days_to_next
FROM (
    SELECT *, (
        SELECT min(n.purchased_at)
        FROM order_summary n
        WHERE n.customer_id = o.customer_id AND n.order_id <> o.order_id
            AND n.purchased_at > o.delivered_at AND n.purchased_at <= o.delivered_at + INTERVAL 90 DAY
    ) AS next_at
    FROM order_summary o
    WHERE is_late IS NOT NULL AND customer_id IS NOT NULL
        AND delivered_at + INTERVAL 90 DAY <= (SELECT max(purchased_at) FROM order_summary)
)
GROUP BY ALL
