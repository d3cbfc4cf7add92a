SELECT product_id, p.product_category_name,
    nullif(product_weight_g, 'NaN') AS product_weight_g,
    nullif(product_length_cm, 'NaN') AS product_length_cm,
    nullif(product_height_cm, 'NaN') AS product_height_cm,
    nullif(product_width_cm, 'NaN') AS product_width_cm,
    product_category_name_english,
    regexp_replace(
        coalesce(array_to_string([
            upper(run[1]) || lower(run[2:])
            FOR run IN regexp_extract_all(
                replace(coalesce(product_category_name_english, p.product_category_name, 'unknown'), '_', ' '),
                '\pL+|\PL+')
        ], ''), ''),
        '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS category_en
FROM products p
LEFT JOIN category_translation t ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name
