"""Column names for the model inputs and the feature store."""

CALENDAR_FEATURES = ("hour_of_day", "day_of_week", "is_weekend")

WINDOW_FEATURES = (
    "transactions_last_7days",
    "transactions_last_30days",
    "avg_amount_last_7days",
    "avg_amount_last_30days",
    "max_amount_last_7days",
    "max_amount_last_30days",
    "total_amount_last_7days",
    "total_amount_last_30days",
    "stddev_amount_last_30days",
    "amount_vs_avg_ratio",
    "unique_merchants_last_30days",
    "same_as_prev_location",
    "unique_locations_last_30days",
    "card_not_present_last_30days",
    "card_not_present_ratio",
)

PAIR_FEATURES = (
    "user_merchant_txn_count",
    "user_merchant_avg_amount",
    "user_merchant_max_amount",
    "user_merchant_stddev_amount",
)

DERIVED_FEATURES = (*CALENDAR_FEATURES, *WINDOW_FEATURES, *PAIR_FEATURES, "risk_score")

# Model inputs, in feature vector order.
NUMERIC_INPUTS = ("amount", *DERIVED_FEATURES)
CATEGORICAL_INPUTS = ("card_type", "merchant", "location", "spending_pattern")
MODEL_INPUTS = (*NUMERIC_INPUTS, "card_present", *CATEGORICAL_INPUTS)

FEATURE_COLUMNS = (
    "transaction_id",
    "user_id",
    "timestamp",
    "amount",
    "merchant",
    "location",
    "card_present",
    "card_type",
    *DERIVED_FEATURES,
    "spending_pattern",
)
