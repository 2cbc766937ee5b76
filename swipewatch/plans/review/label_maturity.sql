-- Confirmed frauds by the whole days from their first try to the verdict in force.
WITH in_force AS (
    SELECT DISTINCT ON (transaction_id) transaction_id, decided_at, is_confirmed_fraud AS verdict
    FROM review_decisions
    WHERE is_confirmed_fraud IS NOT NULL
    ORDER BY decided_at DESC, decision_id DESC
), waits AS (
    SELECT greatest(epoch_us(decided_at) - epoch_us(min(timestamp)), 0) // 86400000000 AS days_after_payment
    FROM transactions_by_user JOIN in_force USING (transaction_id)
    WHERE verdict
    GROUP BY transaction_id, decided_at
)
SELECT days_after_payment, count(*) AS confirmed_count,
    sum(count(*)) OVER (ORDER BY days_after_payment) / sum(count(*)) OVER () AS known_share
FROM waits
GROUP BY days_after_payment
