-- uses: review_records
SELECT DISTINCT review_id, order_id, review_score, review_creation_date
FROM review_records
WHERE review_score BETWEEN 1 AND 5
