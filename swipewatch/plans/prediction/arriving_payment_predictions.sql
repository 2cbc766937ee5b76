-- The rules' prediction for each id's last message, and whether any of its messages raised an alert.
WITH payments AS (
    SELECT arrival, transaction_id, user_id, timestamp, amount, merchant, location, card_type, card_present
    FROM {{usable_messages}}
)
SELECT * EXCLUDE (arrival), CASE WHEN max(is_fraud_prediction) OVER same_id = 1 THEN 'NEW' END AS status
FROM {{rule_predictions}}
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY arrival = max(arrival) OVER same_id
