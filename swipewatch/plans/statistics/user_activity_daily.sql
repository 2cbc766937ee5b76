-- The daily user activity of the stored history.
WITH payments AS (FROM transactions_by_user)
SELECT * FROM {{daily_activity}}
