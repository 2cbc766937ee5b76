-- Runs of at least five tiny remote charges without a gap of more than ten minutes.
WITH probes AS (
    SELECT * FROM transactions_by_user
    WHERE NOT card_present AND amount > 0 AND amount <= 5
    QUALIFY timestamp = min(timestamp) OVER (PARTITION BY user_id, transaction_id)
), gaps AS (
    SELECT *, epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER sequence > 600000000 AS breaks
    FROM probes
    WINDOW sequence AS (PARTITION BY user_id ORDER BY timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY user_id ORDER BY timestamp) AS run FROM gaps
)
SELECT user_id, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS probe_count,
    count(DISTINCT merchant) AS merchant_count, sum(amount)::DOUBLE AS total_amount
FROM numbered
GROUP BY user_id, run
HAVING probe_count >= 5
