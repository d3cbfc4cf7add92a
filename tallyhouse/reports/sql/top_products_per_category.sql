-- uses: delivered_cents
SELECT order_year, category_en AS category,
    (row_number() OVER (PARTITION BY order_year, category_en ORDER BY sum(cents) DESC, product_id))::INT
        AS product_rank,
    product_id, sum(cents) / 100 AS revenue_usd, count(*) AS units, avg(review_score) AS avg_review
FROM delivered_cents
WHERE product_id IS NOT NULL AND category_en <> 'Unknown'
GROUP BY order_year, category_en, product_id
QUALIFY product_rank <= 3
