-- uses: reviews_upsert as reviews
-- uses: analytics_master
FROM analytics_master
