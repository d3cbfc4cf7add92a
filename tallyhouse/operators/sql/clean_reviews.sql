SELECT review_id, order_id, review_score, review_creation_date
FROM reviews
WHERE review_score BETWEEN 1 AND 5
