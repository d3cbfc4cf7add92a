-- uses: analytics_master
SELECT score, count(*) AS review_count, score || ' ★' AS score_label
FROM (SELECT trunc(review_score)::INT AS score FROM analytics_master WHERE review_score IS NOT NULL)
GROUP BY score
