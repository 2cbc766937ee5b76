-- The values of each categorical input by falling frequency, and one last entry for missing values.
WITH payments AS (
    SELECT payment.card_type, merchant, location, spending_pattern
    FROM transactions_by_user AS payment LEFT JOIN user_profiles USING (user_id)
), occurrences AS (
    SELECT input_name, category, 1 AS weight
    FROM payments UNPIVOT INCLUDE NULLS (category FOR input_name IN (card_type, merchant, location, spending_pattern))
    UNION ALL
    SELECT unnest(['card_type', 'merchant', 'location', 'spending_pattern']), NULL, 0
)
SELECT input_name, category, sum(weight)::BIGINT AS row_count,
    row_number() OVER (PARTITION BY input_name ORDER BY category IS NULL, row_count DESC, category) - 1
        AS category_index
FROM occurrences
GROUP BY input_name, category
