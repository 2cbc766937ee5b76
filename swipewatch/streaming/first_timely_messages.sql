-- Each id's first usable message among those that arrived within 24 hours of their payment.
SELECT * FROM {{usable_messages}}
WHERE epoch_us(received_at) - epoch_us(timestamp) <= 24 * 3600000000
QUALIFY arrival = min(arrival) OVER (PARTITION BY transaction_id)
