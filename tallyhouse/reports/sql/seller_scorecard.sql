-- uses: order_summary, clean_order_items
WITH sold AS (
    SELECT *, try_cast(shipping_limit_date AS TIMESTAMP) AS due
    FROM (SELECT DISTINCT * FROM clean_order_items) JOIN order_summary USING (order_id)
    WHERE is_delivered AND seller_id IS NOT NULL
), by_item AS (
    SELECT seller_id, count(*) AS item_count, round(sum(item_revenue), 2) AS revenue_brl,
        avg((shipped_at > due)::INT) FILTER (strftime(due, '%Y-%m-%d %H:%M:%S') = shipping_limit_date)
            AS missed_handover_share
    FROM sold
    GROUP BY seller_id
), by_order AS (
    SELECT seller_id, count(*) AS order_count, avg(is_late::INT) AS late_share, avg(review_score) AS avg_review
    FROM (SELECT DISTINCT seller_id, order_id, is_late, review_score FROM sold)
    GROUP BY seller_id
)
FROM by_item JOIN by_order USING (seller_id)
