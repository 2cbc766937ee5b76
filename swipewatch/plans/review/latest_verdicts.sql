-- The verdict in force for each transaction id.
SELECT transaction_id, last(is_confirmed_fraud ORDER BY decided_at, decision_id) AS verdict
FROM review_decisions
WHERE is_confirmed_fraud IS NOT NULL
GROUP BY transaction_id
