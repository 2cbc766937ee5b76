-- Runs of a user's alerts without a gap of more than 24 hours.
WITH gaps AS (
    SELECT *, epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER sequence > 24 * 3600000000 AS breaks
    FROM fraud_alerts
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW sequence AS (PARTITION BY user_id ORDER BY timestamp, alert_id)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY user_id ORDER BY timestamp, alert_id) AS run FROM gaps
)
SELECT first(alert_id ORDER BY timestamp, alert_id) AS case_id, user_id,
    min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS alert_count,
    sum(amount)::DOUBLE AS total_amount, max(score) AS max_score
FROM numbered
GROUP BY user_id, run
