-- The rules' predictions for the latest version of each day-bucketed payment.
WITH payments AS (
    SELECT transaction_id, user_id, timestamp, amount, merchant, location, card_type, card_present
    FROM transactions_by_time
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY timestamp DESC, date_bucket DESC) = 1
)
SELECT *, CASE WHEN is_fraud_prediction = 1 THEN 'NEW' END AS status FROM {{rule_predictions}}
