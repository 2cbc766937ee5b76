-- The features of the topic's payments, pooled with the stored payments of other ids.
WITH incoming AS (
    SELECT transaction_id, user_id, timestamp, merchant, location, rounded_amount AS amount, card_type, card_present
    FROM {{last_messages}}
), pool AS (
    SELECT * FROM transactions_by_user ANTI JOIN incoming USING (transaction_id)
    UNION ALL BY NAME
    SELECT * FROM incoming
)
SELECT * EXCLUDE (is_flagged_fraud) FROM {{pool_features}} SEMI JOIN incoming USING (transaction_id)
