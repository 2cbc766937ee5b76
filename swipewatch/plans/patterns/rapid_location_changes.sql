-- In-person payments at another place than the one before, within an hour of it.
SELECT transaction_id, user_id, timestamp, location,
    lag(transaction_id) OVER sequence AS prev_transaction_id,
    lag(location) OVER sequence AS prev_location,
    (epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER sequence) / 1e6 AS gap_seconds
FROM transactions_by_user
WHERE card_present AND location IS NOT NULL
WINDOW sequence AS (PARTITION BY user_id ORDER BY timestamp, transaction_id)
QUALIFY location <> prev_location AND gap_seconds <= 3600
