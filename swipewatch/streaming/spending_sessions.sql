-- Runs of a user's payments without a gap of more than thirty minutes.
WITH gaps AS (
    SELECT *, epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER sequence > 1800000000 AS breaks
    FROM {{first_timely_messages}}
    WINDOW sequence AS (PARTITION BY user_id ORDER BY timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY user_id ORDER BY timestamp) AS run FROM gaps
)
SELECT user_id, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS transaction_count,
    count(*) FILTER (NOT card_present) AS card_not_present_count, sum(rounded_amount)::DOUBLE AS total_amount
FROM numbered
GROUP BY user_id, run
