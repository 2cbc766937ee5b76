-- Merchants at which at least two victims paid in the 720 hours before their first confirmed fraud.
WITH users AS (
    SELECT user_id, epoch_us(min(timestamp) FILTER (is_confirmed_fraud)) AS fraud_start
    FROM transactions_by_user
    GROUP BY user_id
)
SELECT merchant,
    count(DISTINCT user_id) FILTER (fraud_start - epoch_us(timestamp) BETWEEN 1 AND 720 * 3600000000) AS victim_count,
    count(DISTINCT user_id) AS customer_count,
    victim_count / customer_count / (SELECT count(fraud_start) / count(*) FROM users) AS lift
FROM transactions_by_user JOIN users USING (user_id)
WHERE merchant IS NOT NULL
GROUP BY merchant
HAVING victim_count >= 2
