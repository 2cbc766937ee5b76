-- The refunds that leave the balance of a user at a merchant below zero, with the part that no purchase covers.
WITH payments AS (
    SELECT * FROM transactions_by_user
    WHERE merchant IS NOT NULL AND amount IS NOT NULL
    QUALIFY timestamp = min(timestamp) OVER (PARTITION BY user_id, transaction_id)
), balanced AS (
    SELECT *, sum(amount) OVER (PARTITION BY user_id, merchant ORDER BY timestamp, amount < 0, transaction_id) AS balance
    FROM payments
)
SELECT transaction_id, user_id, timestamp, merchant, amount, least(-balance, -amount)::DOUBLE AS unbacked_amount
FROM balanced
WHERE amount < 0 AND balance < 0
