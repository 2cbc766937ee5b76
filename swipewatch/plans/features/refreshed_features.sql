-- The features of the history once the topic has been merged into it, computed from scratch.
WITH pool AS {{amended_history}}
SELECT * FROM {{pool_features}}
