-- The usable messages, numbered in order of arrival, with their amount in cents and what the rules make of them.
SELECT * EXCLUDE (reject_reason),
    row_number() OVER (ORDER BY received_at, topic_partition, topic_offset) AS arrival,
    TRY_CAST(amount::VARCHAR AS DECIMAL(28, 2)) AS rounded_amount,
    TRY_CAST(amount::VARCHAR AS DECIMAL(12, 2)) AS stored_amount,
    strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS date,
    (CASE WHEN amount > 1000 THEN 0.7 WHEN location = 'FOREIGN' THEN 0.6 ELSE 0.1 END)::DOUBLE AS score,
    CASE
        WHEN amount > 1000 THEN 'High amount transaction'
        WHEN location = 'FOREIGN' THEN 'Foreign transaction'
        ELSE 'Normal transaction'
    END AS reason
FROM {{decoded_messages}}
WHERE reject_reason IS NULL
