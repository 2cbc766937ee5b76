-- Each user's most frequent merchants and locations among their genuine payments.
WITH genuine AS (
    SELECT * FROM transactions_by_user WHERE is_confirmed_fraud IS NOT TRUE
), merchants AS (
    SELECT user_id, list(merchant ORDER BY visits DESC, merchant) AS ranked
    FROM (SELECT user_id, merchant, count(*) AS visits FROM genuine WHERE merchant IS NOT NULL GROUP BY ALL)
    GROUP BY user_id
), locations AS (
    SELECT user_id, list(location ORDER BY visits DESC, location) AS ranked
    FROM (SELECT user_id, location, count(*) AS visits FROM genuine WHERE location IS NOT NULL GROUP BY ALL)
    GROUP BY user_id
)
SELECT user_id, transaction_count,
    coalesce(merchants.ranked[:8], []) AS usual_merchants,
    coalesce(locations.ranked[:3], []) AS usual_locations
FROM (SELECT user_id, count(*) AS transaction_count FROM genuine GROUP BY user_id)
LEFT JOIN merchants USING (user_id)
LEFT JOIN locations USING (user_id)
