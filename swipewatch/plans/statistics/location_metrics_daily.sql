-- Payments, flagged fraud and amounts per location and day.
SELECT location, strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS date, count(*) AS transaction_count,
    count(*) FILTER (is_flagged_fraud) AS fraud_count,
    sum(amount)::DOUBLE AS total_amount, avg(amount) AS avg_transaction_amount
FROM transactions_by_user
WHERE location IS NOT NULL
GROUP BY 1, 2
