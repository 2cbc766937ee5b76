-- Each user's ten most recent payments.
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, transaction_id))::INT AS recency_rank,
    transaction_id, timestamp, merchant, location, amount, is_flagged_fraud
FROM transactions_by_user
QUALIFY recency_rank <= 10
