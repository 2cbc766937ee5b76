-- Day-bucketed payments with their user's profile and all-history totals.
WITH users AS (
    SELECT user_id, count(*) AS payments, avg(amount) AS mean, max(amount) AS highest, sum(amount) AS total,
        count(*) FILTER (NOT card_present) AS remote
    FROM transactions_by_user
    GROUP BY user_id
), pairs AS (
    SELECT user_id, merchant, count(*) AS payments, avg(amount) AS mean, max(amount) AS highest
    FROM transactions_by_user
    GROUP BY user_id, merchant
)
SELECT date_bucket, transaction_id, user_id, timestamp, coalesce(amount, 0)::DOUBLE AS amount, merchant,
    payment.card_type, coalesce(risk_score::DOUBLE, 0) AS risk_score, spending_pattern,
    coalesce(users.payments, 0) AS transactions_last_30days,
    coalesce(users.mean, 0) AS avg_amount_last_30days,
    coalesce(users.highest, 0)::DOUBLE AS max_amount_last_30days,
    coalesce(users.total, 0)::DOUBLE AS total_amount_last_30days,
    coalesce(users.remote, 0) AS card_not_present_last_30days,
    coalesce(pairs.payments, 0) AS user_merchant_txn_count,
    coalesce(pairs.mean, 0) AS user_merchant_avg_amount,
    coalesce(pairs.highest, 0)::DOUBLE AS user_merchant_max_amount,
    hour(utc)::INT AS hour_of_day,
    (dayofweek(utc) + 1)::INT AS day_of_week,
    (isodow(utc) >= 6)::INT AS is_weekend,
    CASE WHEN users.mean <> 0 THEN coalesce(amount / users.mean, 0) ELSE 1 END AS amount_vs_avg_ratio
FROM (SELECT *, timezone('UTC', timestamp) AS utc FROM transactions_by_time) AS payment
LEFT JOIN user_profiles USING (user_id)
LEFT JOIN users USING (user_id)
LEFT JOIN pairs USING (user_id, merchant)
