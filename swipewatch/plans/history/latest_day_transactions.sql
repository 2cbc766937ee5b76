-- The hundred most recent payments of each day bucket.
SELECT date_bucket,
    (row_number() OVER (PARTITION BY date_bucket ORDER BY timestamp DESC, transaction_id))::INT AS recency_rank,
    transaction_id, user_id, timestamp, merchant, location, amount, is_flagged_fraud
FROM transactions_by_time
QUALIFY recency_rank <= 100
