-- The user's other payments within 24 hours of each alert.
WITH nearby AS (
    SELECT alert_id, other.amount, is_flagged_fraud, other.timestamp > alert.timestamp AS is_after
    FROM fraud_alerts AS alert
    LEFT JOIN transactions_by_user AS other
        ON other.user_id = alert.user_id
        AND other.transaction_id <> alert.transaction_id
        AND abs(epoch_us(other.timestamp) - epoch_us(alert.timestamp)) <= 24 * 3600000000
)
SELECT alert_id,
    count(*) FILTER (NOT is_after) AS count_before,
    coalesce(sum(amount) FILTER (NOT is_after), 0)::DOUBLE AS amount_before,
    count(*) FILTER (is_after) AS count_after,
    coalesce(sum(amount) FILTER (is_after), 0)::DOUBLE AS amount_after,
    count(*) FILTER (is_after AND is_flagged_fraud) AS flagged_after
FROM nearby
GROUP BY alert_id
