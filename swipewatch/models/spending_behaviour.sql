-- Each user's purchases: how many, how large and how remote.
SELECT user_id, count(*) AS transaction_count, avg(amount) AS avg_amount,
    count(*) FILTER (NOT card_present) / count(*) AS card_not_present_ratio
FROM transactions_by_user
WHERE amount > 0
GROUP BY user_id
