-- uses: order_summary
SELECT strftime(purchased_at, '%Y-%m') AS order_yearmonth, is_late, stage, count(*) AS order_count,
    avg(epoch(span) / 3600) AS avg_hours, median(epoch(span) / 3600) AS median_hours
FROM (
    SELECT *, unnest(['approval', 'handling', 'transit']) AS stage,
        unnest([approved_at - purchased_at, shipped_at - approved_at, delivered_at - shipped_at]) AS span
    FROM order_summary
)
WHERE is_late IS NOT NULL AND epoch(span) >= 0
GROUP BY ALL
