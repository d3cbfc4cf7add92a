-- uses: review_records
SELECT * EXCLUDE (received_at, line) FROM review_records
