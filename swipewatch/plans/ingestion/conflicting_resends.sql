-- The transaction ids whose usable messages differ in a field.
WITH cells AS (
    SELECT transaction_id, unnest(range(7)) AS place,
        unnest(['user_id', 'timestamp', 'merchant', 'location', 'amount', 'card_present', 'card_type']) AS field,
        unnest([user_id, timestamp::VARCHAR, merchant, location, amount::VARCHAR, card_present::VARCHAR, card_type]) AS cell
    FROM {{usable_messages}}
), changes AS (
    SELECT transaction_id, list(field ORDER BY place) AS changed_fields
    FROM (SELECT transaction_id, place, field FROM (SELECT DISTINCT * FROM cells) GROUP BY ALL HAVING count(*) > 1)
    GROUP BY transaction_id
)
SELECT transaction_id, count(*) AS message_count, min(received_at) AS first_received, max(received_at) AS last_received,
    first(amount ORDER BY arrival) AS first_amount, last(amount ORDER BY arrival) AS last_amount, changed_fields
FROM {{usable_messages}} JOIN changes USING (transaction_id)
GROUP BY transaction_id, changed_fields
