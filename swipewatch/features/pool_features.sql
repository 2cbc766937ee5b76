-- The feature row of every payment in the relation "pool", which the including statement defines.
WITH framed AS (
    SELECT *,
        count(*) OVER short AS short_rows,
        count(*) OVER long AS long_rows,
        avg(amount) OVER short AS short_mean,
        avg(amount) OVER long AS long_mean,
        max(amount) OVER short AS short_max,
        max(amount) OVER long AS long_max,
        sum(amount) OVER short AS short_total,
        sum(amount) OVER long AS long_total,
        stddev_samp(amount) OVER long AS long_deviation,
        count(DISTINCT merchant) OVER long AS merchants,
        count(DISTINCT location) OVER long AS locations,
        count(*) FILTER (NOT card_present) OVER long AS remote_rows,
        lag(location) OVER (PARTITION BY user_id ORDER BY timestamp, transaction_id) AS previous_location
    FROM (SELECT *, epoch_us(timestamp) AS micros, timezone('UTC', timestamp) AS utc FROM pool)
    WINDOW short AS (PARTITION BY user_id ORDER BY micros RANGE 168 * 3600000000 PRECEDING),
        long AS (PARTITION BY user_id ORDER BY micros RANGE 720 * 3600000000 PRECEDING)
), pairs AS (
    SELECT user_id, merchant,
        count(*) AS pair_rows, avg(amount) AS pair_mean, max(amount) AS pair_max, stddev_samp(amount) AS pair_deviation
    FROM pool
    GROUP BY user_id, merchant
)
SELECT transaction_id, user_id, timestamp, coalesce(amount, 0)::DOUBLE AS amount,
    merchant, location, card_present, framed.card_type,
    hour(utc)::INT AS hour_of_day,
    (dayofweek(utc) + 1)::INT AS day_of_week,
    (isodow(utc) >= 6)::INT AS is_weekend,
    short_rows AS transactions_last_7days,
    long_rows AS transactions_last_30days,
    coalesce(short_mean, 0) AS avg_amount_last_7days,
    coalesce(long_mean, 0) AS avg_amount_last_30days,
    coalesce(short_max, 0)::DOUBLE AS max_amount_last_7days,
    coalesce(long_max, 0)::DOUBLE AS max_amount_last_30days,
    coalesce(short_total, 0)::DOUBLE AS total_amount_last_7days,
    coalesce(long_total, 0)::DOUBLE AS total_amount_last_30days,
    coalesce(long_deviation, 0) AS stddev_amount_last_30days,
    coalesce(amount / nullif(long_mean, 0), 0) AS amount_vs_avg_ratio,
    merchants AS unique_merchants_last_30days,
    coalesce(location = previous_location, false)::INT AS same_as_prev_location,
    locations AS unique_locations_last_30days,
    remote_rows AS card_not_present_last_30days,
    remote_rows / long_rows AS card_not_present_ratio,
    coalesce(pair_rows, 0) AS user_merchant_txn_count,
    coalesce(pair_mean, 0) AS user_merchant_avg_amount,
    coalesce(pair_max, 0)::DOUBLE AS user_merchant_max_amount,
    coalesce(pair_deviation, 0) AS user_merchant_stddev_amount,
    coalesce(risk_score::DOUBLE, 0) AS risk_score,
    spending_pattern, is_flagged_fraud
FROM framed
LEFT JOIN pairs USING (user_id, merchant)
LEFT JOIN user_profiles USING (user_id)
