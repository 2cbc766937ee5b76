-- Items opened and closed per day, the backlog, and the mean time to a decision.
WITH items AS (
    SELECT timezone('UTC', min(timestamp)) AS opened,
        CASE WHEN min(decided_at) IS NOT NULL THEN greatest(opened, timezone('UTC', min(decided_at))) END AS closed
    FROM flagged_transactions LEFT JOIN review_decisions USING (transaction_id)
    GROUP BY transaction_id
), days AS (
    SELECT opened::DATE AS day FROM items UNION SELECT closed::DATE FROM items WHERE closed IS NOT NULL
)
SELECT day::VARCHAR AS date,
    count(*) FILTER (opened::DATE = day) AS opened_count,
    count(*) FILTER (closed::DATE = day) AS closed_count,
    count(*) FILTER (closed IS NULL OR closed::DATE > day) AS backlog,
    avg((epoch_us(closed) - epoch_us(opened)) / 3600e6) FILTER (closed::DATE = day) AS avg_hours_to_close
FROM days JOIN items ON opened::DATE <= day
GROUP BY day
