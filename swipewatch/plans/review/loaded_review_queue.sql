-- The review queue with the topic's newly flagged payments, numbered newest first.
WITH queue AS (
    SELECT * FROM flagged_transactions
    UNION ALL BY NAME
    SELECT false AS is_reviewed, timestamp, transaction_id, user_id, merchant, location, stored_amount AS amount,
        card_type, card_present, score::FLOAT AS fraud_score
    FROM {{last_messages}} ANTI JOIN flagged_transactions USING (transaction_id)
    WHERE score > 0.5
)
SELECT *, row_number() OVER (PARTITION BY is_reviewed ORDER BY timestamp DESC, transaction_id) AS queue_position
FROM queue
