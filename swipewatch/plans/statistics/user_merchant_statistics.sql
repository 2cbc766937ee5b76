-- All-time statistics of each user at each merchant.
SELECT user_id, merchant, count(*) AS user_merchant_txn_count, avg(amount) AS user_merchant_avg_amount,
    max(amount)::DOUBLE AS user_merchant_max_amount, stddev_samp(amount) AS user_merchant_stddev_amount
FROM transactions_by_user
WHERE merchant IS NOT NULL
GROUP BY ALL
