-- uses: delivered_cents
SELECT customer_state AS state, count(DISTINCT order_id) AS order_count, sum(cents) / 100 AS revenue_usd,
    round(avg(score_hundredths)) / 100 AS avg_review
FROM delivered_cents
WHERE customer_state IS NOT NULL
GROUP BY ALL
