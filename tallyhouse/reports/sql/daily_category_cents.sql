-- Every category on every day of the range; cents are null on a day without rows.
-- uses: delivered_cents
WITH totals AS (
    SELECT category_en AS category, order_purchase_timestamp::DATE AS order_date, coalesce(sum(cents), 0) AS cents
    FROM delivered_cents
    GROUP BY ALL
), grid AS (
    SELECT category,
        unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM totals))::DATE
            AS order_date
    FROM (SELECT DISTINCT category FROM totals)
)
FROM grid LEFT JOIN totals USING (category, order_date)
