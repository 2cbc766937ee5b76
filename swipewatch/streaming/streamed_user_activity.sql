-- The daily user activity of the topic.
WITH payments AS (
    SELECT user_id, timestamp, merchant, location, rounded_amount AS amount FROM {{first_timely_messages}}
)
SELECT * FROM {{daily_activity}}
