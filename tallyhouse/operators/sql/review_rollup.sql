-- uses: clean_reviews
SELECT order_id, round_even(avg(review_score) * 10, 0) / 10 AS review_score
FROM clean_reviews
WHERE order_id IS NOT NULL
GROUP BY order_id
