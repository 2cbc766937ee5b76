-- One-hour windows per location, starting every quarter of an hour.
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {{first_timely_messages}}
    WHERE location IS NOT NULL
)
SELECT location, window_start, count(*) AS transaction_count,
    count(*) FILTER (NOT card_present) AS card_not_present_count,
    count(*) FILTER (amount > 1000) AS high_amount_count,
    max(amount) AS max_amount
FROM placed
GROUP BY location, window_start
