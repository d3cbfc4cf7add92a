SELECT payment_type,
    array_to_string([
        upper(run[1]) || lower(run[2:])
        FOR run IN regexp_extract_all(replace(payment_type, '_', ' '), '\pL+|\PL+')
    ], '') AS label,
    count(*) AS lines
FROM payments
GROUP BY payment_type
