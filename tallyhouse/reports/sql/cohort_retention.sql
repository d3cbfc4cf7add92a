-- uses: order_summary
WITH purchases AS (
    SELECT *, date_trunc('month', min(purchased_at) OVER (PARTITION BY customer_id)) AS cohort
    FROM order_summary
    WHERE is_delivered AND customer_id IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, purchased_at)::INT AS month_offset,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    count(DISTINCT customer_id) / cohort_size AS retention, round(sum(value_brl), 2) AS revenue_brl
FROM purchases JOIN sizes USING (cohort)
GROUP BY cohort_month, month_offset, cohort_size
