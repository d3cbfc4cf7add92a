SELECT coalesce(max(nullif(rate, 'NaN')), 0.20) AS rate
FROM exchange_rates
WHERE currency_pair = 'BRL_USD'
