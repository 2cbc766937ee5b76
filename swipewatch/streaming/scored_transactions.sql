-- Each id's last message with its rule score, and its alert if any of its messages raised one.
SELECT transaction_id, user_id, timestamp, merchant, amount, score, reason,
    CASE WHEN max(score) OVER same_id > 0.5 THEN transaction_id END AS alert_id
FROM {{usable_messages}}
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY arrival = max(arrival) OVER same_id
