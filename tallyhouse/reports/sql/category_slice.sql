-- uses: top_twenty_categories
FROM top_twenty_categories ORDER BY revenue_usd DESC NULLS LAST, category LIMIT 10
