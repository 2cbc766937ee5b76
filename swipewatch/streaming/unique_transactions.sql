-- The topic with each payment once.
SELECT transaction_id, user_id, timestamp, merchant, location, amount, card_present, card_type, received_at
FROM {{first_timely_messages}}
