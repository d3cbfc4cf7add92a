-- uses: category_totals
SELECT * EXCLUDE (place, running),
    round_even(1000 * running / nullif(sum(round(revenue_usd * 100)) OVER (), 0), 0) / 10 AS cumulative_pct
FROM category_totals
