-- uses: restated_current_facts as analytics_master
-- uses: dashboard_refresh, top_twenty_categories, top_states, payment_share
FROM dashboard_refresh
WHERE CASE report
    WHEN 'monthly_revenue' THEN label LIKE '2017-%'
    WHEN 'delivery_performance' THEN label LIKE '2017-%'
    WHEN 'revenue_by_state' THEN label IN (SELECT state FROM top_states)
    WHEN 'top_categories' THEN label IN (
        SELECT category FROM top_twenty_categories ORDER BY revenue_usd DESC NULLS LAST, category LIMIT 7)
    ELSE true
END
UNION ALL
SELECT 'payment_breakdown', payment_type, 'share_pct', share_pct FROM payment_share
