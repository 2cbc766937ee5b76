-- The different merchants and locations of each payment's trailing 30 days.
SELECT transaction_id, user_id, timestamp, unique_merchants_last_30days, unique_locations_last_30days
FROM {{history_features}}
