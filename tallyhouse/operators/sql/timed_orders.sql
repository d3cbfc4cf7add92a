-- uses: clean_orders
SELECT *,
    floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)::INT AS delivery_days,
    floor(epoch(order_estimated_delivery_date - order_purchase_timestamp) / 86400)::INT AS estimated_days,
    coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false) AS on_time
FROM clean_orders
