-- uses: orders_upsert as shop_orders
-- uses: monthly_revenue
FROM monthly_revenue
