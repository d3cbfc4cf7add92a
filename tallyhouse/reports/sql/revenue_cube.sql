-- uses: delivered_cents
SELECT grouping(order_year, customer_state, category_en)::INT AS rollup_level,
    order_year, customer_state AS state, category_en AS category,
    sum(cents) / 100 AS revenue_usd, count(DISTINCT order_id) AS order_count,
    avg(review_score) AS avg_review, avg(on_time::INT) AS on_time_share
FROM delivered_cents
GROUP BY CUBE (order_year, customer_state, category_en)
HAVING count(*) > 0
