-- uses: analytics_master
FROM analytics_master
