-- Defects of the history per day.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY timestamp, user_id) AS attempt
    FROM transactions_by_user
)
SELECT strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS date,
    count(*) AS row_count,
    count(*) FILTER (amount IS NULL) AS null_amounts,
    count(*) FILTER (amount <= 0) AS non_positive_amounts,
    count(*) FILTER (coalesce(merchant, '') = '') AS missing_merchants,
    count(*) FILTER (coalesce(location, '') = '') AS missing_locations,
    count(*) FILTER (is_flagged_fraud IS NULL) AS null_labels,
    count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_profiles)) AS unknown_user_rows,
    count(*) FILTER (attempt > 1) AS repeated_id_rows
FROM numbered
GROUP BY 1
