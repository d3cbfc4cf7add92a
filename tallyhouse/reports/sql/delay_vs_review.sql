-- uses: order_summary
SELECT greatest(-14, least(14, ceil(epoch(delivered_at - estimated_at) / 86400)))::INT AS delay_days,
    count(*) AS order_count, avg(review_score) AS avg_review, avg((review_score <= 2)::INT) AS low_score_share
FROM order_summary
WHERE is_late IS NOT NULL AND review_score IS NOT NULL
GROUP BY ALL
