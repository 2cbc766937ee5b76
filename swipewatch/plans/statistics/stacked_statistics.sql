-- User, merchant and alert statistics of the relations "payments" and "raised", which the including statement defines.
WITH by_user AS (
    SELECT 'user' AS scope, user_id, count(*) AS transaction_count, sum(amount)::DOUBLE AS total_amount,
        avg(amount) AS avg_amount, min(amount)::DOUBLE AS min_amount, max(amount)::DOUBLE AS max_amount
    FROM payments
    GROUP BY ALL
), by_merchant AS (
    SELECT 'merchant' AS scope, merchant, count(*) AS transaction_count, count(DISTINCT user_id) AS unique_users,
        sum(amount)::DOUBLE AS total_amount, avg(amount) AS avg_amount
    FROM payments
    GROUP BY ALL
), of_alerts AS (
    SELECT 'alerts' AS scope, count(*) AS alert_count, count(DISTINCT user_id) AS affected_users,
        fsum(score) AS total_risk_score, favg(score) AS avg_risk_score
    FROM raised
)
SELECT scope, user_id, merchant, transaction_count, unique_users, total_amount, avg_amount, min_amount, max_amount,
    alert_count, affected_users, total_risk_score, avg_risk_score
FROM (FROM by_user UNION ALL BY NAME FROM by_merchant UNION ALL BY NAME FROM of_alerts)
