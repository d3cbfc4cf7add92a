-- uses: master_incremental_refresh, rate_extract
WITH closing AS (
    SELECT last(rate ORDER BY fetched_at, page_id)
    FROM rate_extract JOIN rate_pages USING (page_id)
    WHERE year(fetched_at) = 2017 AND rate > 0 AND NOT is_fallback
)
SELECT * EXCLUDE (rate) REPLACE (
    coalesce(round_even(item_revenue * rate * 100, 0) / 100, item_revenue_usd) AS item_revenue_usd,
    coalesce(round_even(price * rate * 100, 0) / 100, price_usd) AS price_usd)
FROM (SELECT *, CASE WHEN order_year = 2017 THEN (FROM closing) END AS rate FROM master_incremental_refresh)
