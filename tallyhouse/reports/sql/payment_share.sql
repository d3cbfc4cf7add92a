-- uses: payment_breakdown
SELECT *, round(1000 * order_count / nullif(sum(order_count) OVER (), 0)) / 10 AS share_pct
FROM payment_breakdown
