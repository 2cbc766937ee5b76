-- Spending and unusual payments per user and day in the relation "payments", which the including statement defines.
SELECT user_id, strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS date, count(*) AS transaction_count,
    sum(amount)::DOUBLE AS total_amount, avg(amount) AS avg_transaction_amount,
    count(location) FILTER (NOT list_contains(usual_locations, location)) AS unusual_locations_count,
    count(merchant) FILTER (NOT list_contains(usual_merchants, merchant)) AS unusual_merchants_count
FROM payments LEFT JOIN user_profiles USING (user_id)
GROUP BY 1, 2
