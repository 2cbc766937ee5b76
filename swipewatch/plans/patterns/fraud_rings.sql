-- The victims that chains of confirmed fraud at the same merchant on the same day connect.
WITH RECURSIVE confirmed AS (
    SELECT user_id, merchant, timezone('UTC', timestamp)::DATE AS day, amount
    FROM transactions_by_user
    WHERE is_confirmed_fraud
), links AS (
    SELECT DISTINCT one.user_id AS source, other.user_id AS target
    FROM confirmed AS one JOIN confirmed AS other USING (merchant, day)
), reachable (user_id, reached) AS (
    SELECT user_id, user_id FROM confirmed
    UNION
    SELECT user_id, target FROM reachable JOIN links ON source = reached
), members AS (
    SELECT user_id, min(reached) AS ring_id FROM reachable GROUP BY user_id
), rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_size, coalesce(sum(amount), 0)::DOUBLE AS ring_amount
    FROM members JOIN confirmed USING (user_id)
    GROUP BY ring_id
)
SELECT user_id, ring_id, ring_size, ring_amount FROM members JOIN rings USING (ring_id)
