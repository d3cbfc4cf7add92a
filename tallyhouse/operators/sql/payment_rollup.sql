SELECT order_id,
    first(payment_type ORDER BY src_pos) FILTER (payment_type IS NOT NULL) AS payment_type,
    max(payment_installments) AS payment_installments,
    coalesce(sum(nullif(payment_value, 'NaN')::DECIMAL(18, 6)), 0)::DOUBLE AS total_payment
FROM payments
WHERE order_id IS NOT NULL
GROUP BY order_id
