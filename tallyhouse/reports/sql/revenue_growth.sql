-- uses: delivered_cents
WITH totals AS (
    SELECT customer_state AS state, date_trunc('month', order_purchase_timestamp) AS first_day, sum(cents) AS cents
    FROM delivered_cents
    WHERE customer_state IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT state,
        unnest((SELECT generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH) FROM totals)) AS first_day
    FROM (SELECT DISTINCT state FROM totals)
), filled AS (
    SELECT state, first_day, coalesce(cents, 0) AS cents FROM grid LEFT JOIN totals USING (state, first_day)
)
SELECT state, strftime(first_day, '%Y-%m') AS order_yearmonth, cents / 100 AS revenue_usd,
    sum(cents) OVER (PARTITION BY state, year(first_day) ORDER BY first_day) / 100 AS ytd_revenue_usd,
    cents / nullif(lag(cents, 1) OVER w, 0) AS mom_ratio,
    cents / nullif(lag(cents, 12) OVER w, 0) AS yoy_ratio
FROM filled
WINDOW w AS (PARTITION BY state ORDER BY first_day)
