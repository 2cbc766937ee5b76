-- The population stability index of each input between the history and the topic.
WITH payments AS (
    SELECT false AS is_new, amount::DOUBLE AS amount, timestamp, card_present, card_type, merchant, location
    FROM transactions_by_user
    UNION ALL
    SELECT true, amount, timestamp, card_present, card_type, merchant, location FROM {{last_messages}}
), binned AS (
    SELECT is_new, card_type, merchant, location, card_present::VARCHAR AS card_present,
        hour(timezone('UTC', timestamp))::VARCHAR AS hour_of_day,
        CASE
            WHEN amount <= 0 THEN 'to 0' WHEN amount <= 10 THEN 'to 10' WHEN amount <= 50 THEN 'to 50'
            WHEN amount <= 100 THEN 'to 100' WHEN amount <= 500 THEN 'to 500' WHEN amount <= 1000 THEN 'to 1000'
            WHEN amount <= 2000 THEN 'to 2000' WHEN amount > 2000 THEN 'more'
        END AS amount
    FROM payments
), counts AS (
    SELECT input_name, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM binned
    UNPIVOT INCLUDE NULLS (bin FOR input_name IN (amount, hour_of_day, card_present, card_type, merchant, location))
    GROUP BY input_name, bin
), shares AS (
    SELECT *,
        (old_rows + 0.5) / sum(old_rows + 0.5) OVER (PARTITION BY input_name) AS p,
        (new_rows + 0.5) / sum(new_rows + 0.5) OVER (PARTITION BY input_name) AS q
    FROM counts
)
SELECT input_name, count(p) AS bin_count, coalesce(sum((p - q) * ln(p / q)), 0) AS psi,
    coalesce(sum(new_rows) FILTER (old_rows = 0), 0)::BIGINT AS unseen_rows
FROM (SELECT unnest(['amount', 'hour_of_day', 'card_present', 'card_type', 'merchant', 'location']) AS input_name)
LEFT JOIN shares USING (input_name)
GROUP BY input_name
