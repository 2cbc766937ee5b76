-- The user-merchant statistics over strictly earlier payments.
SELECT transaction_id, user_id, timestamp, merchant,
    count(merchant) OVER earlier AS prior_txn_count,
    avg(counted) OVER earlier AS prior_avg_amount,
    (max(counted) OVER earlier)::DOUBLE AS prior_max_amount,
    stddev_samp(counted) OVER earlier AS prior_stddev_amount
FROM (SELECT *, CASE WHEN merchant IS NOT NULL THEN amount END AS counted FROM transactions_by_user)
WINDOW earlier AS (
    PARTITION BY user_id, merchant ORDER BY epoch_us(timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
