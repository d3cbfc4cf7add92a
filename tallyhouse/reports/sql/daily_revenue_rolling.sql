-- uses: daily_category_cents
SELECT category, order_date, coalesce(cents, 0) / 100 AS revenue_usd,
    coalesce(sum(cents) OVER (w ROWS 6 PRECEDING), 0) / 100 AS revenue_7d_usd,
    coalesce(sum(cents) OVER (w ROWS 27 PRECEDING), 0) / 100 AS revenue_28d_usd
FROM daily_category_cents
WINDOW w AS (PARTITION BY category ORDER BY order_date)
