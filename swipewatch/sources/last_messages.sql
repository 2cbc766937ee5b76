-- The last usable message of each transaction id.
SELECT * FROM {{usable_messages}}
QUALIFY arrival = max(arrival) OVER (PARTITION BY transaction_id)
