-- uses: analytics_master
SELECT if(on_time, 'On time', 'Late') AS delivery_status,
    round(avg(round(review_score * 100))) / 100 AS avg_review_score, count(*) AS order_count
FROM analytics_master
WHERE review_score IS NOT NULL
GROUP BY on_time
