-- uses: revenue_by_state
FROM revenue_by_state ORDER BY revenue_usd DESC NULLS LAST, state LIMIT 15
