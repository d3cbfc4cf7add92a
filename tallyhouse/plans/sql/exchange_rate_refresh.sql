-- uses: rate_extract
SELECT 'BRL_USD' AS currency_pair, coalesce(last(rate ORDER BY fetched_at, page_id), 0.20) AS rate
FROM rate_extract JOIN rate_pages USING (page_id)
