-- The features of the stored history.
WITH pool AS (SELECT * FROM transactions_by_user)
SELECT * FROM {{pool_features}}
