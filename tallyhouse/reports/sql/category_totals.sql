-- uses: delivered_cents
SELECT category_en AS category, sum(cents) / 100 AS revenue_usd, count(DISTINCT order_id) AS order_count,
    round(avg(price_cents)) / 100 AS avg_price_usd, round(avg(score_hundredths)) / 100 AS avg_review,
    row_number() OVER w AS place,
    CASE WHEN count(cents) > 0 THEN sum(sum(cents)) OVER w END AS running
FROM delivered_cents
WHERE category_en <> 'Unknown'
GROUP BY category_en
WINDOW w AS (ORDER BY sum(cents) DESC NULLS LAST, category_en)
