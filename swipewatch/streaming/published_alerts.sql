-- The source position, key and members of the message that each alerting message leads to.
SELECT topic_partition, topic_offset, transaction_id AS key,
    transaction_id, user_id, timestamp, score, reason, merchant, amount
FROM {{usable_messages}}
WHERE score > 0.5
