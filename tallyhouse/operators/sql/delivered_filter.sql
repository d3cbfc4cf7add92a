-- uses: analytics_master
FROM analytics_master WHERE order_status = 'delivered'
