-- Each alert with its decisions of the following 168 hours, or alone if there is none.
SELECT alert_id, alert.transaction_id, decision_id, decided_at, is_confirmed_fraud,
    (epoch_us(decided_at) - epoch_us(timestamp)) / 1e6 AS wait_seconds
FROM fraud_alerts AS alert
LEFT JOIN (SELECT DISTINCT * FROM review_decisions) AS decision
    ON decision.transaction_id = alert.transaction_id
    AND epoch_us(decided_at) - epoch_us(timestamp) BETWEEN 0 AND 168 * 3600000000
