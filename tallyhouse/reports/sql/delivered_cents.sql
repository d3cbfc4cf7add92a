-- Delivered fact rows, with amounts and scores as whole hundredths.
-- uses: delivered_filter
SELECT *,
    round(item_revenue_usd * 100)::BIGINT AS cents,
    round(price_usd * 100)::BIGINT AS price_cents,
    round(total_payment * 100)::BIGINT AS payment_cents,
    round(review_score * 100)::BIGINT AS score_hundredths
FROM delivered_filter
