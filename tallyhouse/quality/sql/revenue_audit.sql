-- uses: clean_orders, clean_products, stored_rate
WITH items AS MATERIALIZED (
    SELECT row_number() OVER () AS item, order_id, product_id,
        coalesce(price > 0 AND NOT isnan(price) AND NOT isnan(freight_value), false) AS is_valid,
        coalesce(nullif(price, 'NaN'), 0) + coalesce(nullif(freight_value, 'NaN'), 0) AS value
    FROM order_items
),
yields AS (
    SELECT item, count(*) AS fact_rows, sum(value) AS brl,
        sum(round_even(value * (FROM stored_rate) * 100, 0)) AS usd_cents
    FROM items i
    JOIN clean_orders o ON i.order_id IS NOT DISTINCT FROM o.order_id
    LEFT JOIN clean_products p ON i.product_id IS NOT DISTINCT FROM p.product_id
    LEFT JOIN customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
    WHERE is_valid AND order_status = 'delivered'
    GROUP BY item
)
SELECT CASE
        WHEN NOT is_valid THEN 'invalid_item'
        WHEN NOT EXISTS (FROM shop_orders o WHERE o.order_id IS NOT DISTINCT FROM i.order_id) THEN 'no_order'
        WHEN NOT EXISTS (FROM clean_orders o WHERE o.order_id IS NOT DISTINCT FROM i.order_id) THEN 'no_purchase_time'
        WHEN y.fact_rows IS NULL THEN 'not_delivered'
        WHEN y.fact_rows = 1 THEN 'counted_once'
        ELSE 'multiplied'
    END AS outcome,
    count(*) AS item_rows,
    round(sum(value), 2) AS raw_brl,
    coalesce(sum(y.fact_rows), 0)::BIGINT AS fact_rows,
    round(coalesce(sum(brl), 0), 2) AS reported_brl,
    coalesce(sum(usd_cents), 0) / 100 AS reported_usd
FROM items i LEFT JOIN yields y USING (item)
GROUP BY 1
