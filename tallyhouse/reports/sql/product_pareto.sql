-- uses: delivered_cents
SELECT product_id, cents / 100 AS revenue_usd, row_number() OVER w AS revenue_rank,
    sum(cents) OVER w / nullif(sum(cents) OVER (), 0) AS cumulative_share,
    5 * (sum(cents) OVER w - cents) < 4 * sum(cents) OVER () AS is_core
FROM (SELECT product_id, sum(cents) AS cents FROM delivered_cents WHERE product_id IS NOT NULL GROUP BY ALL)
WINDOW w AS (ORDER BY cents DESC, product_id)
