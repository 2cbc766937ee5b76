-- The day-bucketed table after the usable messages have been upserted into the days of their payments.
WITH sent AS (
    SELECT *, date AS date_bucket FROM {{usable_messages}}
    QUALIFY arrival = max(arrival) OVER (PARTITION BY timestamp, transaction_id)
)
SELECT date_bucket, timestamp, transaction_id, sent.user_id, sent.merchant, sent.location, stored_amount AS amount,
    sent.card_type, sent.card_present, is_flagged_fraud, is_confirmed_fraud
FROM sent LEFT JOIN transactions_by_time USING (date_bucket, timestamp, transaction_id)
UNION ALL BY NAME
SELECT * FROM transactions_by_time ANTI JOIN sent USING (date_bucket, timestamp, transaction_id)
