-- Per payment, the earlier rows of its merchant and user, and how many of them stood confirmed as fraud just then.
WITH verdicts AS (
    SELECT *, lead(decided_at) OVER (PARTITION BY transaction_id ORDER BY decided_at, decision_id) AS overruled_at
    FROM (SELECT DISTINCT * FROM review_decisions WHERE is_confirmed_fraud IS NOT NULL)
), frauds AS (
    SELECT user_id, merchant, greatest(timestamp, decided_at) AS since, overruled_at
    FROM transactions_by_user JOIN verdicts USING (transaction_id)
    WHERE verdicts.is_confirmed_fraud
), counted AS (
    SELECT transaction_id, user_id, timestamp, merchant,
        if(merchant IS NULL, 0, rank() OVER (PARTITION BY merchant ORDER BY timestamp) - 1) AS merchant_prior_count,
        (
            SELECT count(*) FROM frauds
            WHERE merchant = payment.merchant AND since < timestamp AND (overruled_at < timestamp) IS NOT TRUE
        ) AS merchant_known_frauds,
        rank() OVER (PARTITION BY user_id ORDER BY timestamp) - 1 AS user_prior_count,
        (
            SELECT count(*) FROM frauds
            WHERE user_id = payment.user_id AND since < timestamp AND (overruled_at < timestamp) IS NOT TRUE
        ) AS user_known_frauds
    FROM transactions_by_user AS payment
)
SELECT transaction_id, user_id, timestamp, merchant, merchant_prior_count, merchant_known_frauds,
    merchant_known_frauds / nullif(merchant_prior_count, 0) AS merchant_fraud_rate, user_prior_count, user_known_frauds
FROM counted
