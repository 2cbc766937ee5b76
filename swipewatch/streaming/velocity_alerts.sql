-- Payments that are at least their user's fifth within ten minutes.
SELECT transaction_id, user_id, timestamp,
    count(*) OVER recent AS recent_count, (sum(rounded_amount) OVER recent)::DOUBLE AS recent_amount
FROM {{first_timely_messages}}
WINDOW recent AS (PARTITION BY user_id ORDER BY epoch_us(timestamp) RANGE 600000000 PRECEDING)
QUALIFY recent_count >= 5
