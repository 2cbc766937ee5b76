-- Each payment against the same user's previous one.
SELECT transaction_id, user_id, timestamp, amount::DOUBLE AS amount,
    (lag(amount) OVER sequence)::DOUBLE AS prev_transaction_amount,
    (amount - lag(amount) OVER sequence)::DOUBLE AS amount_diff_from_prev,
    coalesce(location = lag(location) OVER sequence, false)::INT AS same_as_prev_location
FROM transactions_by_user
WINDOW sequence AS (PARTITION BY user_id ORDER BY timestamp, transaction_id)
