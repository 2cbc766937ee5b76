-- Flagged, confirmed and missed fraud over the cube of spending pattern, card type and card presence.
SELECT grouping(spending_pattern, payment.card_type, card_present)::INT AS rolled_up,
    spending_pattern, payment.card_type, card_present,
    count(*) AS transaction_count,
    count(*) FILTER (is_flagged_fraud) AS flagged_count,
    count(*) FILTER (is_confirmed_fraud) AS confirmed_count,
    count(*) FILTER (is_confirmed_fraud AND is_flagged_fraud IS NOT TRUE) AS missed_count,
    coalesce(sum(amount) FILTER (is_confirmed_fraud), 0)::DOUBLE AS confirmed_amount
FROM transactions_by_user AS payment LEFT JOIN user_profiles USING (user_id)
GROUP BY CUBE (spending_pattern, payment.card_type, card_present)
HAVING transaction_count > 0
