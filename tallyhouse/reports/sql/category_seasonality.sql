-- uses: delivered_cents
SELECT *, (peak_revenue_usd / 2) / nullif(other_revenue_usd / 10, 0) AS uplift,
    (row_number() OVER (PARTITION BY order_year ORDER BY peak_revenue_usd DESC, category))::INT AS peak_rank
FROM (
    SELECT category_en AS category, order_year,
        coalesce(sum(cents) FILTER (order_month >= 11), 0) / 100 AS peak_revenue_usd,
        coalesce(sum(cents) FILTER (order_month < 11), 0) / 100 AS other_revenue_usd
    FROM delivered_cents
    WHERE category_en <> 'Unknown'
    GROUP BY ALL
)
