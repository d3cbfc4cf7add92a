-- uses: analytics_master, rate_extract
WITH closing AS (
    SELECT last(rate ORDER BY fetched_at, page_id)
    FROM rate_extract JOIN rate_pages USING (page_id)
    WHERE year(fetched_at) = 2017 AND rate > 0 AND NOT is_fallback
)
SELECT order_yearmonth, count(*) AS fact_rows,
    sum(round_even(coalesce(item_revenue * rate, item_revenue_usd) * 100, 0)) / 100 AS revenue_usd,
    sum(round_even(coalesce(price * rate, price_usd) * 100, 0)) / 100 AS goods_usd
FROM (SELECT *, CASE WHEN order_year = 2017 THEN (FROM closing) END AS rate FROM analytics_master)
GROUP BY order_yearmonth
