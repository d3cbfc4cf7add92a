-- uses: delivered_cents
SELECT order_yearmonth, order_year, order_month,
    sum(cents) / 100 AS revenue_usd, count(DISTINCT order_id) AS order_count
FROM delivered_cents
GROUP BY ALL
