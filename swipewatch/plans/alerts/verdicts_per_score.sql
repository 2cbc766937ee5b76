-- How many decided alerts have each score and how many of them were fraud, by rising score.
SELECT score, count(*) AS alert_count, count(*) FILTER (verdict) AS confirmed_count
FROM fraud_alerts JOIN {{latest_verdicts}} USING (transaction_id)
WHERE score IS NOT NULL
GROUP BY score
ORDER BY score
