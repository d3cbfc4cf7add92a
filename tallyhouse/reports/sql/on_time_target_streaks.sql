-- uses: order_summary
WITH missed AS (
    SELECT customer_state AS state, date_trunc('month', purchased_at) AS first_day, count(*) AS placed,
        count(*) FILTER (is_late) AS late
    FROM order_summary
    WHERE is_late IS NOT NULL AND customer_state IS NOT NULL
    GROUP BY ALL
    HAVING 5 * late > placed
), starts AS (
    SELECT *,
        lag(first_day) OVER (PARTITION BY state ORDER BY first_day)
            IS DISTINCT FROM first_day - INTERVAL 1 MONTH AS opens_run
    FROM missed
)
SELECT state, strftime(min(first_day), '%Y-%m') AS first_month, strftime(max(first_day), '%Y-%m') AS last_month,
    count(*)::INT AS month_count, sum(placed)::BIGINT AS order_count, sum(late)::BIGINT AS late_count
FROM (SELECT *, sum(opens_run::INT) OVER (PARTITION BY state ORDER BY first_day) AS run FROM starts)
GROUP BY state, run
