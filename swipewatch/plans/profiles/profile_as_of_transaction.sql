-- Each payment with the profile version that was valid at its time.
WITH versions AS (SELECT * FROM user_profiles UNION ALL BY NAME SELECT * FROM user_profile_updates)
SELECT transaction_id, payment.user_id, timestamp,
    last_updated AS profile_updated, risk_score::DOUBLE AS risk_score, spending_pattern
FROM transactions_by_user AS payment
LEFT JOIN versions ON versions.user_id = payment.user_id AND last_updated <= timestamp
QUALIFY row_number() OVER (
    PARTITION BY payment.user_id, timestamp, transaction_id ORDER BY last_updated DESC, update_id DESC NULLS LAST
) = 1
