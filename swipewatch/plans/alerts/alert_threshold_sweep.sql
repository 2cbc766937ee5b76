-- Alerts, verdicts, precision and recall at each threshold.
WITH alerts AS (SELECT score, verdict FROM fraud_alerts LEFT JOIN {{latest_verdicts}} USING (transaction_id))
SELECT threshold::INT AS threshold_percent,
    count(score) AS alert_count,
    count(*) FILTER (verdict) AS confirmed_count,
    count(*) FILTER (NOT verdict) AS cleared_count,
    confirmed_count / nullif(confirmed_count + cleared_count, 0) AS "precision",
    confirmed_count / nullif((SELECT count(*) FROM alerts WHERE verdict), 0) AS recall
FROM range(50, 100, 5) AS thresholds (threshold) LEFT JOIN alerts ON score > threshold / 100
GROUP BY threshold
