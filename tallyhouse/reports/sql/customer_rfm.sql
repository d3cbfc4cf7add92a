-- uses: order_summary
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_brl) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (max(max(purchased_at::DATE)) OVER () - max(purchased_at::DATE))::INT AS recency_days,
        count(*) AS order_count, round(sum(value_brl), 2) AS spend_brl
    FROM order_summary
    WHERE is_delivered AND customer_id IS NOT NULL
    GROUP BY customer_id
)
