-- The review queue after each payment's latest decision has been applied.
WITH items AS (
    SELECT * FROM flagged_transactions
    QUALIFY is_reviewed = bool_or(is_reviewed) OVER (PARTITION BY timestamp, transaction_id)
), rulings AS (
    SELECT * FROM review_decisions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC, decision_id DESC) = 1
)
SELECT timestamp, transaction_id, is_reviewed OR decision_id IS NOT NULL AS is_reviewed,
    user_id, merchant, location, amount, card_type, card_present, fraud_score,
    CASE WHEN decision_id IS NULL THEN items.review_notes ELSE rulings.review_notes END AS review_notes,
    is_confirmed_fraud, decided_at
FROM items LEFT JOIN rulings USING (transaction_id)
