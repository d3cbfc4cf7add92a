-- uses: stream_monthly_revenue, monthly_revenue
SELECT order_yearmonth,
    coalesce(b.revenue_usd, 0) AS revenue_before_usd, coalesce(a.revenue_usd, 0) AS revenue_after_usd,
    round(revenue_after_usd - revenue_before_usd, 2) AS change_usd,
    coalesce(b.order_count, 0) AS orders_before, coalesce(a.order_count, 0) AS orders_after
FROM monthly_revenue b FULL JOIN stream_monthly_revenue a USING (order_yearmonth)
