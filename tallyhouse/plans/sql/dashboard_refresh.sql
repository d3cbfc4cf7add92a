-- uses: kpi_summary, monthly_revenue, top_twenty_categories, revenue_by_state
-- uses: payment_breakdown, delivery_performance, review_distribution, late_vs_review
WITH wide AS (
    SELECT 'kpi_summary' AS report, 'all' AS label,
        ['total_orders', 'total_revenue_usd', 'avg_order_value_usd', 'avg_review_score', 'on_time_pct'] AS measures,
        [total_orders, total_revenue_usd, avg_order_value_usd, avg_review_score, on_time_pct] AS cells
    FROM kpi_summary
    UNION ALL
    SELECT 'monthly_revenue', order_yearmonth, ['revenue_usd', 'order_count'], [revenue_usd, order_count]
    FROM monthly_revenue
    UNION ALL
    SELECT 'top_categories', category,
        ['revenue_usd', 'order_count', 'avg_price_usd', 'avg_review', 'cumulative_pct'],
        [revenue_usd, order_count, avg_price_usd, avg_review, cumulative_pct]
    FROM top_twenty_categories
    UNION ALL
    SELECT 'revenue_by_state', state,
        ['order_count', 'revenue_usd', 'avg_review'], [order_count, revenue_usd, avg_review]
    FROM revenue_by_state
    UNION ALL
    SELECT 'payment_breakdown', payment_type,
        ['order_count', 'revenue_usd', 'avg_payment_brl'], [order_count, revenue_usd, avg_payment_brl]
    FROM payment_breakdown
    UNION ALL
    SELECT 'delivery_performance', order_yearmonth,
        ['total_orders', 'on_time_count', 'on_time_pct', 'avg_delivery_days'],
        [total_orders, on_time_count, on_time_pct, avg_delivery_days]
    FROM delivery_performance
    UNION ALL
    SELECT 'review_distribution', score_label, ['review_count'], [review_count] FROM review_distribution
    UNION ALL
    SELECT 'late_vs_review', delivery_status, ['avg_review_score', 'order_count'], [avg_review_score, order_count]
    FROM late_vs_review
)
SELECT report, label, unnest(measures) AS measure, unnest(cells) AS value FROM wide
