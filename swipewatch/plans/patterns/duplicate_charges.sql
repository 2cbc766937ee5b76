-- Charges that repeat the one before them within two minutes, retries aside.
WITH originals AS (
    SELECT * FROM transactions_by_user
    QUALIFY timestamp = min(timestamp) OVER (PARTITION BY user_id, transaction_id)
)
SELECT transaction_id, user_id, timestamp, merchant, amount,
    lag(transaction_id) OVER sequence AS prev_transaction_id,
    (epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER sequence) / 1e6 AS gap_seconds
FROM originals
WHERE merchant IS NOT NULL AND amount > 0
WINDOW sequence AS (PARTITION BY user_id, merchant, amount ORDER BY timestamp, transaction_id)
QUALIFY gap_seconds <= 120
