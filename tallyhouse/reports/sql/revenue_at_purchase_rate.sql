-- uses: delivered_cents, rate_extract
WITH usable AS (
    SELECT fetched_at, arg_max(rate, page_id) AS rate
    FROM rate_extract JOIN rate_pages USING (page_id)
    WHERE rate > 0 AND NOT is_fallback
    GROUP BY fetched_at
), converted AS (
    SELECT *, round_even(item_revenue * coalesce(rate, 0.20) * 100, 0) AS historical
    FROM delivered_cents ASOF LEFT JOIN usable ON order_purchase_timestamp >= fetched_at
    WHERE item_revenue IS NOT NULL
)
SELECT order_yearmonth, sum(historical) / 100 AS historical_usd, sum(cents) / 100 AS stored_usd,
    sum(historical - cents) / 100 AS difference_usd, count(*) FILTER (rate IS NULL) AS fallback_rows
FROM converted
GROUP BY order_yearmonth
