-- Each id's first message, scored against the trailing 720 hours of history and topic together.
WITH streamed AS (
    SELECT transaction_id, user_id, timestamp, rounded_amount AS amount, true AS is_streamed
    FROM {{usable_messages}}
    QUALIFY arrival = min(arrival) OVER (PARTITION BY transaction_id)
), pooled AS (
    SELECT * FROM streamed
    UNION ALL
    SELECT transaction_id, user_id, timestamp, amount, false
    FROM transactions_by_user ANTI JOIN streamed USING (user_id, timestamp, transaction_id)
), framed AS (
    SELECT *, count(*) OVER recent AS payments, avg(amount) OVER recent AS mean
    FROM pooled
    WINDOW recent AS (PARTITION BY user_id ORDER BY epoch_us(timestamp) RANGE 720 * 3600000000 PRECEDING)
)
SELECT transaction_id, user_id, timestamp, amount::DOUBLE AS amount,
    payments AS transactions_last_30days, mean AS avg_amount_last_30days,
    (0.1 + if(amount > 1000, 0.3, 0) + if(round(amount / nullif(mean, 0), 12) > 5, 0.4, 0))::DOUBLE
        AS fraud_probability,
    (fraud_probability > 0.5)::DOUBLE AS is_fraud_prediction
FROM framed
WHERE is_streamed
