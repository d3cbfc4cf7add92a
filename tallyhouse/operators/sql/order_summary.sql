-- uses: clean_orders, clean_order_items, payment_rollup, review_rollup
WITH merged AS (
    SELECT order_id, min(customer_id) AS customer_id,
        coalesce(bool_or(order_status = 'delivered'), false) AS is_delivered,
        min(order_purchase_timestamp) AS purchased_at,
        min(order_approved_at) AS approved_at,
        min(order_delivered_carrier_date) AS shipped_at,
        min(order_delivered_customer_date) AS delivered_at,
        min(order_estimated_delivery_date) AS estimated_at
    FROM clean_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
), amounts AS (
    SELECT order_id, count(*) AS items, round(sum(item_revenue), 2) AS revenue,
        round(sum(freight_value), 2) AS freight
    FROM (SELECT DISTINCT * FROM clean_order_items)
    GROUP BY order_id
)
SELECT order_id, customer_id,
    (SELECT min(c.customer_state) FROM customers c WHERE c.customer_id = merged.customer_id) AS customer_state,
    is_delivered, purchased_at, approved_at, shipped_at, delivered_at, estimated_at,
    CASE WHEN is_delivered THEN delivered_at > estimated_at END AS is_late,
    coalesce(items, 0) AS item_count, coalesce(revenue, 0) AS value_brl, coalesce(freight, 0) AS freight_brl,
    payment_type, payment_installments, total_payment, review_score
FROM merged
LEFT JOIN amounts USING (order_id)
LEFT JOIN payment_rollup USING (order_id)
LEFT JOIN review_rollup USING (order_id)
