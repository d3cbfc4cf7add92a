-- uses: daily_category_cents
WITH compared AS (
    SELECT *,
        (coalesce(lag(cents, 7) OVER w, 0) + coalesce(lag(cents, 14) OVER w, 0)
            + coalesce(lag(cents, 21) OVER w, 0) + coalesce(lag(cents, 28) OVER w, 0)) / 4 AS usual
    FROM daily_category_cents
    WINDOW w AS (PARTITION BY category ORDER BY order_date)
)
SELECT order_date, (row_number() OVER (ORDER BY sum(cents) - sum(usual) DESC, order_date))::INT AS peak_rank,
    sum(cents) / 100 AS revenue_usd, sum(usual) / 100 AS baseline_usd,
    first(category ORDER BY cents - usual DESC NULLS LAST, category) AS top_category,
    max(cents - usual) / 100 AS category_excess_usd
FROM compared
WHERE order_date >= (SELECT min(order_date) + 28 FROM compared)
GROUP BY order_date
HAVING count(cents) > 0
QUALIFY peak_rank <= 20
