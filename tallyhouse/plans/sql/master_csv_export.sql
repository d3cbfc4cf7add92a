-- uses: analytics_master
SELECT * REPLACE (
    nullif(order_id, '') AS order_id,
    nullif(customer_id, '') AS customer_id,
    nullif(order_status, '') AS order_status,
    nullif(product_id, '') AS product_id,
    nullif(seller_id, '') AS seller_id,
    nullif(shipping_limit_date, '') AS shipping_limit_date,
    nullif(category_en, '') AS category_en,
    nullif(customer_city, '') AS customer_city,
    nullif(customer_state, '') AS customer_state,
    nullif(payment_type, '') AS payment_type)
FROM analytics_master
