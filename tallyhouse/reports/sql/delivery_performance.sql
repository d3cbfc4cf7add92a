-- uses: delivered_filter
SELECT order_yearmonth, order_year, order_month, count(*) AS total_orders,
    count(*) FILTER (on_time) AS on_time_count,
    round(avg(1000 * on_time::INT)) / 10 AS on_time_pct,
    round(avg(10 * delivery_days)) / 10 AS avg_delivery_days
FROM delivered_filter
GROUP BY ALL
