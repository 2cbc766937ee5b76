"""Input table schemas and column groups shared across jobs."""

# Columns that order messages by arrival, and columns that uniquely identify a message in its topic.
ARRIVAL_ORDER = ("received_at", "topic_partition", "topic_offset")
OFFSET_KEY = ("topic_partition", "topic_offset")

# Primary key columns of a stored payment, in key order and in output order.
HISTORY_KEY = ("user_id", "timestamp", "transaction_id")
ID_COLUMNS = ("transaction_id", "user_id", "timestamp")
USER_KEY = ("user_id",)

PAYMENT_SCHEMA = {
    "merchant": "string",
    "location": "string",
    "amount": "decimal(12,2)",
    "card_type": "string",
    "card_present": "boolean",
}
LABEL_SCHEMA = {"is_flagged_fraud": "boolean", "is_confirmed_fraud": "boolean"}
PROFILE_SCHEMA = {
    "user_id": "string",
    "name": "string",
    "spending_pattern": "string",
    "usual_merchants": "array<string>",
    "usual_locations": "array<string>",
    "card_type": "string",
    "risk_score": "float",
    "created_at": "timestamp",
    "last_updated": "timestamp",
}

INPUT_TABLES = {
    "raw_transactions": {
        "topic_offset": "bigint",
        "topic_partition": "bigint",
        "received_at": "timestamp",
        "message_key": "string",
        "message_value": "string",
    },
    "transactions_by_user": {
        "user_id": "string",
        "transaction_id": "string",
        "timestamp": "timestamp",
        **PAYMENT_SCHEMA,
        **LABEL_SCHEMA,
    },
    "transactions_by_time": {
        "date_bucket": "string",
        "timestamp": "timestamp",
        "transaction_id": "string",
        "user_id": "string",
        **PAYMENT_SCHEMA,
        **LABEL_SCHEMA,
    },
    "user_profiles": PROFILE_SCHEMA,
    "user_profile_updates": {"update_id": "bigint", **PROFILE_SCHEMA},
    "fraud_alerts": {
        "alert_id": "string",
        "transaction_id": "string",
        "user_id": "string",
        "timestamp": "timestamp",
        "merchant": "string",
        "amount": "decimal(12,2)",
        "score": "double",
        "reason": "string",
        "alert_timestamp": "timestamp",
        "status": "string",
    },
    "flagged_transactions": {
        "is_reviewed": "boolean",
        "timestamp": "timestamp",
        "transaction_id": "string",
        "user_id": "string",
        **PAYMENT_SCHEMA,
        "fraud_score": "float",
        "review_notes": "string",
    },
    "review_decisions": {
        "decision_id": "bigint",
        "transaction_id": "string",
        "decided_at": "timestamp",
        "is_confirmed_fraud": "boolean",
        "review_notes": "string",
    },
}


def ddl(table: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in INPUT_TABLES[table].items())
