-- The ids that stand in one or two of the flagged history, the alerts and the queue.
WITH places AS (
    SELECT DISTINCT transaction_id FROM transactions_by_user WHERE is_flagged_fraud
    UNION ALL SELECT DISTINCT transaction_id FROM fraud_alerts
    UNION ALL SELECT DISTINCT transaction_id FROM flagged_transactions
), missed AS (
    SELECT transaction_id AS id FROM places GROUP BY ALL HAVING count(*) < 3
)
SELECT id AS transaction_id,
    CASE (SELECT bool_or(is_flagged_fraud IS TRUE) FROM transactions_by_user WHERE transaction_id = id)
        WHEN true THEN 'flagged' WHEN false THEN 'unflagged' ELSE 'absent' END AS history_state,
    (SELECT count(*) FROM fraud_alerts WHERE transaction_id = id) AS alert_rows,
    (SELECT count(*) FROM flagged_transactions WHERE transaction_id = id) AS queue_rows,
    (SELECT count(DISTINCT decision_id) FROM review_decisions WHERE transaction_id = id) AS decision_count,
    (SELECT verdict FROM {{latest_verdicts}} WHERE transaction_id = id) AS is_confirmed_fraud
FROM missed
