-- uses: order_summary
SELECT payment_type, instalments AS payment_installments, count(*) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY payment_type) AS share_of_method,
    avg(value_brl) AS avg_order_value_brl, median(value_brl) AS median_order_value_brl
FROM (SELECT *, greatest(coalesce(payment_installments, 1), 1) AS instalments FROM order_summary)
WHERE is_delivered AND item_count > 0 AND payment_type <> 'not_defined'
GROUP BY payment_type, instalments
