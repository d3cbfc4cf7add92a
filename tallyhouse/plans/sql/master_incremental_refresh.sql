-- uses: orders_upsert as shop_orders
-- uses: analytics_master
FROM analytics_master
