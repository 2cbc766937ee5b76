-- Merchant days with at least three flagged payments and over three times the rate of the 30 days before.
WITH daily AS (
    SELECT merchant, timezone('UTC', timestamp)::DATE AS day,
        count(*) AS payments, count(*) FILTER (is_flagged_fraud) AS frauds
    FROM transactions_by_user
    WHERE merchant IS NOT NULL
    GROUP BY 1, 2
)
SELECT today.merchant, today.day::VARCHAR AS date, today.payments AS transaction_count, today.frauds AS fraud_count,
    today.frauds / today.payments AS fraud_rate,
    coalesce(sum(earlier.frauds) / sum(earlier.payments), 0) AS baseline_rate
FROM daily AS today
LEFT JOIN daily AS earlier ON earlier.merchant = today.merchant AND today.day - earlier.day BETWEEN 1 AND 30
WHERE today.frauds >= 3
GROUP BY today.merchant, today.day, today.payments, today.frauds
HAVING coalesce(today.frauds * sum(earlier.payments) > 3 * sum(earlier.frauds) * today.payments, true)
