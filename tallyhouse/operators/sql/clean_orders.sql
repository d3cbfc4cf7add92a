-- uses: parse_timestamps
SELECT *,
    year(order_purchase_timestamp)::INT AS order_year,
    month(order_purchase_timestamp)::INT AS order_month,
    strftime(order_purchase_timestamp, '%b %Y') AS order_month_name,
    strftime(order_purchase_timestamp, '%Y-%m') AS order_yearmonth
FROM parse_timestamps
WHERE order_purchase_timestamp IS NOT NULL
