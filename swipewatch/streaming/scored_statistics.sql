-- The statistics of the tables that rule scoring leaves behind.
WITH payments AS (
    SELECT user_id, merchant, rounded_amount AS amount FROM {{last_messages}}
), raised AS (
    SELECT user_id, score FROM {{usable_messages}}
    WHERE score > 0.5
    QUALIFY arrival = max(arrival) OVER (PARTITION BY transaction_id)
)
SELECT * FROM {{stacked_statistics}}
