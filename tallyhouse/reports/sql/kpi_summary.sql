-- uses: delivered_cents
SELECT count(DISTINCT order_id) AS total_orders,
    sum(cents) / 100 AS total_revenue_usd,
    round(avg(cents)) / 100 AS avg_order_value_usd,
    round(avg(score_hundredths)) / 100 AS avg_review_score,
    round(avg(1000 * on_time::INT)) / 10 AS on_time_pct
FROM delivered_cents
