-- uses: monthly_revenue, delivery_performance
FROM monthly_revenue JOIN delivery_performance USING (order_yearmonth, order_year, order_month)
WHERE order_year = 2018
