-- Volume, rejects and delays per topic partition and hour of arrival.
SELECT topic_partition, time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
    count(*) AS message_count,
    count(reject_reason) AS rejected_count,
    count(*) FILTER (delay > 24 * 3600) AS late_count,
    count(*) FILTER (delay < 0) AS early_count,
    max(delay) AS max_delay_seconds,
    max(topic_offset) AS last_offset
FROM (SELECT *, (epoch_us(received_at) - epoch_us(timestamp)) / 1e6 AS delay FROM {{decoded_messages}})
GROUP BY 1, 2
