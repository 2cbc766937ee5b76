-- The by-user history once the whole topic has been ingested. An amount that does not fit the table is null.
SELECT * REPLACE (TRY_CAST(amount AS DECIMAL(12, 2)) AS amount) FROM {{amended_history}}
