-- The topic's payments as numeric values and the positions of their one-hot categories.
WITH positions AS (
    SELECT input_name, category, 24 + row_number() OVER (
        ORDER BY list_position(['card_type', 'merchant', 'location', 'spending_pattern'], input_name), category_index
    )::INT AS position
    FROM {{category_index}}
    WHERE category IS NOT NULL
), features AS {{serving_features}}, hot AS (
    SELECT transaction_id, list(position ORDER BY position) AS hot_positions
    FROM (SELECT * FROM features UNPIVOT (category FOR input_name IN (card_type, merchant, location, spending_pattern)))
    JOIN positions USING (input_name, category)
    GROUP BY transaction_id
)
SELECT transaction_id,
    (SELECT 25 + count(*) FROM positions)::INT AS vector_size,
    [
        amount, hour_of_day, day_of_week, is_weekend, transactions_last_7days, transactions_last_30days,
        avg_amount_last_7days, avg_amount_last_30days, max_amount_last_7days, max_amount_last_30days,
        total_amount_last_7days, total_amount_last_30days, stddev_amount_last_30days, amount_vs_avg_ratio,
        unique_merchants_last_30days, same_as_prev_location, unique_locations_last_30days,
        card_not_present_last_30days, card_not_present_ratio, user_merchant_txn_count, user_merchant_avg_amount,
        user_merchant_max_amount, user_merchant_stddev_amount, risk_score
    ]::DOUBLE[] AS numeric_values,
    card_present::INT AS card_present,
    coalesce(hot_positions, []) AS hot_positions
FROM features LEFT JOIN hot USING (transaction_id)
