-- uses: order_summary, payment_rollup
SELECT order_id, value_brl AS due_brl, round(p.total_payment, 2) AS paid_brl,
    round(coalesce(paid_brl, 0) - coalesce(due_brl, 0), 2) AS difference_brl,
    CASE
        WHEN due_brl IS NULL THEN 'no_order'
        WHEN paid_brl IS NULL THEN 'no_payment'
        WHEN difference_brl > 0 THEN 'overpaid'
        WHEN difference_brl < 0 THEN 'underpaid'
    END AS finding
FROM order_summary FULL JOIN payment_rollup p USING (order_id)
WHERE finding IS NOT NULL
