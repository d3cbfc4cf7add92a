-- uses: review_records
WITH winners AS (
    SELECT * EXCLUDE (file_id, received_at, line)
    FROM review_records
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY received_at DESC, file_id DESC, line DESC) = 1
)
SELECT * REPLACE (nullif(review_score, 'NaN') AS review_score)
FROM reviews ANTI JOIN winners USING (review_id, order_id)
UNION ALL
FROM winners
