-- The statistics of the stored history and the stored alerts.
WITH payments AS (FROM transactions_by_user), raised AS (FROM fraud_alerts)
SELECT * FROM {{stacked_statistics}}
