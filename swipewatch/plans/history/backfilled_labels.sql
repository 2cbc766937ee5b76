-- The history's labels once the latest verdicts have been applied.
SELECT transaction_id, user_id, timestamp, is_flagged_fraud,
    coalesce(verdict, stored.is_confirmed_fraud) AS is_confirmed_fraud,
    verdict IS NOT NULL AND verdict IS DISTINCT FROM stored.is_confirmed_fraud AS label_changed
FROM transactions_by_user AS stored LEFT JOIN {{latest_verdicts}} USING (transaction_id)
