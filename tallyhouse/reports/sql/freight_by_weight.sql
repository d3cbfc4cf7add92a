-- uses: delivered_filter
SELECT category_en AS category,
    list_max([edge FOR edge IN [0, 500, 1000, 2000, 5000, 10000] IF edge <= product_weight_g]) AS weight_band,
    count(*) AS item_count, avg(freight_value) AS avg_freight_brl, avg(shipping_pct) AS avg_shipping_pct,
    sum(freight_value) / sum(product_weight_g / 1000) AS freight_per_kg,
    avg((freight_value = 0)::INT) AS free_share
FROM delivered_filter
WHERE product_weight_g > 0 AND freight_value >= 0
GROUP BY ALL
