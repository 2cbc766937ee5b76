-- The merchant days within the stored history whose figures change when the topic is merged in.
WITH versions AS (
    SELECT false AS is_new, merchant, timestamp, amount FROM transactions_by_user
    UNION ALL
    SELECT true, merchant, timestamp, amount FROM {{amended_history}}
)
SELECT merchant, strftime(timezone('UTC', timestamp), '%Y-%m-%d') AS date,
    count(*) FILTER (NOT is_new) AS old_count,
    count(*) FILTER (is_new) AS new_count,
    (sum(amount) FILTER (NOT is_new))::DOUBLE AS old_total,
    (sum(amount) FILTER (is_new))::DOUBLE AS new_total
FROM versions
WHERE merchant IS NOT NULL
    AND timezone('UTC', timestamp)::DATE <= (SELECT timezone('UTC', max(timestamp))::DATE FROM transactions_by_user)
GROUP BY 1, 2
HAVING old_count <> new_count OR old_total IS DISTINCT FROM new_total
