-- The by-user history after the usable messages have been upserted into it. Stored labels stay.
WITH sent AS (
    SELECT * FROM {{usable_messages}}
    QUALIFY arrival = max(arrival) OVER (PARTITION BY user_id, timestamp, transaction_id)
)
SELECT user_id, transaction_id, timestamp, sent.merchant, sent.location, rounded_amount AS amount,
    sent.card_type, sent.card_present, is_flagged_fraud, is_confirmed_fraud
FROM sent LEFT JOIN transactions_by_user USING (user_id, timestamp, transaction_id)
UNION ALL BY NAME
SELECT * FROM transactions_by_user ANTI JOIN sent USING (user_id, timestamp, transaction_id)
