-- The charges up to 1000 that exceed it together with those of the same user and merchant in the hour before.
WITH charges AS (
    SELECT * FROM transactions_by_user
    WHERE merchant IS NOT NULL AND amount > 0 AND amount <= 1000
    QUALIFY timestamp = min(timestamp) OVER (PARTITION BY user_id, transaction_id)
)
SELECT transaction_id, user_id, timestamp, merchant, amount,
    count(*) OVER recent AS charge_count, (sum(amount) OVER recent)::DOUBLE AS combined_amount
FROM charges
WINDOW recent AS (PARTITION BY user_id, merchant ORDER BY epoch_us(timestamp) RANGE 3600000000 PRECEDING)
QUALIFY combined_amount > 1000
