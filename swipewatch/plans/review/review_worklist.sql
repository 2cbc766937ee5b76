-- The queued payments that are neither reviewed nor decided, ranked by score times amount.
WITH waiting AS (
    SELECT *, greatest(coalesce(fraud_score::DOUBLE * amount::DOUBLE, 0), 0) AS amount_at_stake
    FROM flagged_transactions
    WHERE transaction_id NOT IN (SELECT transaction_id FROM review_decisions)
        AND transaction_id NOT IN (SELECT transaction_id FROM flagged_transactions WHERE is_reviewed)
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY transaction_id)
)
SELECT row_number() OVER (ORDER BY amount_at_stake DESC, timestamp, transaction_id) AS priority,
    transaction_id, user_id, timestamp, merchant, amount, fraud_score, amount_at_stake
FROM waiting
