-- Payments, rule alerts and amounts of the topic per day and merchant or location.
SELECT dimension, dimension_value, date, count(*) AS transaction_count, count(*) FILTER (score > 0.5) AS fraud_count,
    sum(rounded_amount)::DOUBLE AS total_amount, avg(rounded_amount) AS avg_transaction_amount
FROM {{first_timely_messages}} UNPIVOT (dimension_value FOR dimension IN (merchant, location))
GROUP BY dimension, dimension_value, date
