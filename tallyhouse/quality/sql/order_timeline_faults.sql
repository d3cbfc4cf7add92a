-- uses: clean_orders
SELECT DISTINCT order_id, fault
FROM (
    SELECT order_id, unnest([
        if(order_approved_at < order_purchase_timestamp, 'approved_before_purchase', NULL),
        if(order_delivered_carrier_date < order_approved_at, 'shipped_before_approval', NULL),
        if(order_delivered_customer_date < order_delivered_carrier_date, 'delivered_before_shipping', NULL),
        if(order_delivered_customer_date < order_purchase_timestamp, 'delivered_before_purchase', NULL),
        if(order_estimated_delivery_date < order_purchase_timestamp, 'estimate_before_purchase', NULL),
        if(order_status = 'delivered' AND order_delivered_customer_date IS NULL, 'delivered_without_time', NULL),
        if(order_status IS DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NOT NULL,
            'time_without_delivered', NULL)
    ]) AS fault
    FROM clean_orders
)
WHERE order_id IS NOT NULL AND fault IS NOT NULL
