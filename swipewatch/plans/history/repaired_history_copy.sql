-- The by-time copy with one row per timestamp and id, in its own day and with the by-user copy's values.
WITH offered AS (
    SELECT * FROM transactions_by_time
    UNION ALL BY NAME
    SELECT * FROM transactions_by_user WHERE timestamp >= (SELECT min(timestamp) FROM transactions_by_time)
), chosen AS (
    SELECT * FROM offered
    QUALIFY row_number() OVER (PARTITION BY timestamp, transaction_id ORDER BY date_bucket DESC NULLS FIRST, user_id) = 1
), repaired AS (
    SELECT * REPLACE (strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS date_bucket) FROM chosen
), wrong AS (
    SELECT DISTINCT timestamp, transaction_id, true AS is_wrong FROM (FROM transactions_by_time EXCEPT FROM repaired)
), given AS (
    SELECT DISTINCT timestamp, transaction_id, true AS is_given FROM transactions_by_time
)
SELECT repaired.*, CASE WHEN is_wrong THEN 'corrected' WHEN is_given THEN 'unchanged' ELSE 'added' END AS repair_action
FROM repaired
LEFT JOIN wrong USING (timestamp, transaction_id)
LEFT JOIN given USING (timestamp, transaction_id)
