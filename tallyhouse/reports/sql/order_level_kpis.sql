-- uses: order_summary
SELECT strftime(purchased_at, '%Y-%m') AS order_yearmonth, count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    avg(value_brl) FILTER (item_count > 0) AS avg_order_value_brl,
    median(value_brl) FILTER (item_count > 0) AS median_order_value_brl,
    avg(item_count) FILTER (item_count > 0) AS avg_items,
    avg(review_score) AS avg_review, avg(is_late::INT) AS late_share
FROM order_summary
WHERE is_delivered
GROUP BY ALL
