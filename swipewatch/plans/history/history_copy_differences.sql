-- The payments on which the two copies of the history disagree.
WITH copies AS (
    SELECT *, 'time' AS side FROM transactions_by_time
    UNION ALL BY NAME
    SELECT *, 'user' AS side FROM transactions_by_user
    WHERE timestamp >= (SELECT min(timestamp) FROM transactions_by_time)
)
SELECT transaction_id, timestamp,
    count(*) FILTER (side = 'user') AS by_user_rows,
    count(*) FILTER (side = 'time') AS by_time_rows,
    count(DISTINCT (
        user_id, merchant, location, amount, card_type, card_present, is_flagged_fraud, is_confirmed_fraud
    )) > 1 AS values_differ,
    count(*) FILTER (date_bucket <> strftime(timezone('UTC', timestamp), '%Y-%m-%d')) > 0 AS wrong_bucket
FROM copies
GROUP BY transaction_id, timestamp
HAVING by_user_rows <> 1 OR by_time_rows <> 1 OR values_differ OR wrong_bucket
