-- uses: clean_orders
SELECT order_year, order_month, order_month_name, order_yearmonth, count(*) AS order_rows
FROM clean_orders
GROUP BY ALL
