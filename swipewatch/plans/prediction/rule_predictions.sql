-- What the rules predict for the relation "payments", which the including statement defines.
SELECT payments.* REPLACE (coalesce(payments.amount, 0)::DOUBLE AS amount),
    coalesce(mean, 0) AS avg_amount_last_30days,
    CASE WHEN mean <> 0 THEN coalesce(payments.amount / mean, 0) ELSE 1 END AS amount_vs_avg_ratio,
    (0.1 + if(payments.amount > 1000, 0.3, 0) + if(round(amount_vs_avg_ratio, 12) > 5, 0.4, 0))::DOUBLE
        AS fraud_probability,
    (fraud_probability > 0.5)::DOUBLE AS is_fraud_prediction
FROM payments
LEFT JOIN (SELECT user_id, avg(amount) AS mean FROM transactions_by_user GROUP BY user_id) USING (user_id)
