-- The alerts table after the stream scorer and then the batch predictor have written to it.
WITH writes AS (
    SELECT 0 AS turn, 'stored' AS writer, * REPLACE (amount::DOUBLE AS amount) FROM fraud_alerts
    UNION ALL BY NAME
    SELECT 1 AS turn, 'stream' AS writer, transaction_id AS alert_id, * FROM {{usable_messages}} WHERE score > 0.5
    UNION ALL BY NAME
    SELECT 2 AS turn, 'batch' AS writer, transaction_id AS alert_id, fraud_probability AS score, *
    FROM {{stored_payment_predictions}}
    WHERE fraud_probability > 0.5
)
SELECT alert_id,
    last(transaction_id ORDER BY turn, arrival) AS transaction_id,
    last(user_id ORDER BY turn, arrival) AS user_id,
    last(timestamp ORDER BY turn, arrival) AS timestamp,
    last(merchant ORDER BY turn, arrival) AS merchant,
    last(amount ORDER BY turn, arrival) AS amount,
    last(score ORDER BY turn, arrival) AS score,
    last(reason ORDER BY turn, arrival) FILTER (writer <> 'batch') AS reason,
    last(status ORDER BY turn, arrival) FILTER (writer <> 'stream') AS status,
    last(writer ORDER BY turn, arrival) AS last_writer
FROM writes
GROUP BY alert_id
