"""Decode JSON messages from the transaction topic and encode messages for the alert topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    inline,
    isnull,
    lit,
    schema_of_variant,
    sha1,
    struct,
    to_json,
    when,
)

from swipewatch.functions.clock import DAY, JSON_TIME_OPTIONS, micros_between
from swipewatch.functions.flags import is_true
from swipewatch.functions.money import rounded_amount
from swipewatch.operators.picks import last_per_key
from swipewatch.operators.sieve import deduplicate_keep_last
from swipewatch.sources.schemas import ARRIVAL_ORDER, HISTORY_KEY, PAYMENT_SCHEMA

# Transaction message fields. The two non-string fields stay variants until their JSON type is validated.
MESSAGE_FIELD_TYPES = {
    "transaction_id": "string",
    "user_id": "string",
    "timestamp": "string",
    "merchant": "string",
    "location": "string",
    "amount": "variant",
    "card_present": "variant",
    "card_type": "string",
}
MESSAGE_FIELDS = tuple(MESSAGE_FIELD_TYPES)
RAW_MESSAGE_COLUMNS = ("message_key", "message_value")

REJECT_REASONS = ("malformed", "missing_id", "bad_timestamp", "late")
ALLOWED_LATENESS = DAY

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d(:?\d\d)?)?\z"
)
_TIMEZONE_PATTERN = r"^.{19}[.\d]*+[Z+-]"


def _parse_json(payload: Column, digest: Column) -> Column:
    """Parse a payload into ``objects`` between two sentinels, with ``damage`` as the corrupt record column.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the payload is wrapped
    in an array between two sentinel objects, which are only both parsed if the entire payload is valid JSON. The
    sentinels hold the payload's own ``digest``, so a payload cannot forge them.
    """
    fields_ddl = ", ".join(
        f"`{name}`: {dtype}" for name, dtype in MESSAGE_FIELD_TYPES.items()
    )
    sentinel = concat(lit('{"_seal":"'), digest, lit('"}'))
    envelope = concat(
        lit('{"objects":['), sentinel, lit(","), payload, lit(","), sentinel, lit("]}")
    )
    return from_json(
        envelope,
        f"objects array<struct<{fields_ddl}, _seal: string>>, damage string",
        _STRICT_JSON_OPTIONS,
    )


def _parse_event_time(text: Column) -> Column:
    with_timezone = when(text.rlike(_TIMEZONE_PATTERN), text).otherwise(
        concat(text, lit("Z"))
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), with_timezone.try_cast("timestamp"))


def _typed_fields(message: Column) -> dict[str, Column]:
    """Extract typed fields from a parsed message. Values of the wrong JSON type become null, even if castable."""
    amount = message["amount"]
    card_present = message["card_present"]
    return {name: message[name] for name in MESSAGE_FIELDS} | {
        "timestamp": _parse_event_time(message["timestamp"]),
        "amount": when(
            ~schema_of_variant(amount).isin("STRING", "BOOLEAN"),
            amount.try_cast("double"),
        ),
        "card_present": when(
            schema_of_variant(card_present) == "BOOLEAN",
            card_present.try_cast("boolean"),
        ),
    }


def decode(raw_df: DataFrame, reject_late: bool = False) -> DataFrame:
    """Decode batch or streaming topic records into the eight typed fields and a ``reject_reason``.

    The reason is the first match among ``malformed``, ``missing_id``, ``bad_timestamp`` and, if ``reject_late`` is
    set, ``late``; it is null for valid messages. Rejected messages retain their raw payload instead of the fields.
    Timestamps without a time zone are interpreted as UTC.
    """
    # Both steps use generator expressions so that predicate pushdown does not duplicate the JSON parsing.
    payload = col("message_value")
    digest = col("_seal")
    parsed_df = raw_df.withColumn("_seal", sha1(payload)).select(
        "*", inline(array(_parse_json(payload, digest)))
    )
    start_sentinel, message, end_sentinel = (
        get("objects", index) for index in range(3)
    )
    sentinels_match = (start_sentinel["_seal"] == digest) & (
        end_sentinel["_seal"] == digest
    )
    is_object = sentinels_match & isnull("damage") & message.isNotNull()
    fields = (value.alias(name) for name, value in _typed_fields(message).items())
    flattened_df = parsed_df.select(
        *raw_df.columns, inline(array(struct(is_object.alias("is_object"), *fields)))
    )

    reason = (
        when(~is_true("is_object"), "malformed")
        .when(
            ~is_true((col("transaction_id") != "") & (col("user_id") != "")),
            "missing_id",
        )
        .when(isnull("timestamp"), "bad_timestamp")
    )
    if reject_late:
        reason = reason.when(is_late(), "late")
    typed_exprs = (
        f"if(reject_reason IS NULL, {name}, NULL) AS {name}" for name in MESSAGE_FIELDS
    )
    raw_exprs = (
        f"if(reject_reason IS NULL, NULL, {name}) AS {name}"
        for name in RAW_MESSAGE_COLUMNS
    )
    return flattened_df.withColumn("reject_reason", reason).selectExpr(
        *ARRIVAL_ORDER, *typed_exprs, *raw_exprs, "reject_reason"
    )


def is_valid_message() -> Column:
    """Return whether a decoded message passed validation."""
    return col("reject_reason").isNull()


def outcome_counts() -> dict[str, Column]:
    """Return aggregate expressions that count valid messages and rejections by reason."""
    counts_by_reason = {
        reason: count_if(col("reject_reason") == reason) for reason in REJECT_REASONS
    }
    return {"usable": count("transaction_id"), **counts_by_reason}


def arrival_delay() -> Column:
    """Return microseconds from event time to arrival time; negative if the producer's clock is ahead."""
    return micros_between("timestamp", "received_at")


def is_late() -> Column:
    """Return whether a message arrived more than :data:`ALLOWED_LATENESS` after its event time."""
    return arrival_delay() > ALLOWED_LATENESS


def usable(decoded: DataFrame) -> DataFrame:
    """Select the fields and arrival metadata of valid messages."""
    return decoded.filter(is_valid_message()).select(*MESSAGE_FIELDS, *ARRIVAL_ORDER)


def select_rejected(decoded: DataFrame) -> DataFrame:
    """Select rejected messages in their raw form, with the reject reason."""
    return decoded.filter(~is_valid_message()).select(
        *ARRIVAL_ORDER, *RAW_MESSAGE_COLUMNS, "reject_reason"
    )


def last_per_transaction(messages_df: DataFrame) -> DataFrame:
    """Return the latest message for each transaction ID, by arrival order."""
    return last_per_key(messages_df, ["transaction_id"], ARRIVAL_ORDER)


def as_history_rows(messages_df: DataFrame) -> DataFrame:
    """Convert valid messages to unlabeled payment history updates, keeping the latest per history key."""
    payments_df = messages_df.withColumn("amount", rounded_amount()).select(
        *HISTORY_KEY, *PAYMENT_SCHEMA, *ARRIVAL_ORDER
    )
    return deduplicate_keep_last(payments_df, HISTORY_KEY, ARRIVAL_ORDER)


def encode_alerts(alerts_df: DataFrame) -> DataFrame:
    """Encode each alert as a transaction ID ``key`` and a JSON ``value``, with its source partition and offset."""
    payload = struct(*(name for name in alerts_df.columns if name not in ARRIVAL_ORDER))
    return alerts_df.select(
        "topic_partition",
        "topic_offset",
        col("transaction_id").alias("key"),
        to_json(payload, JSON_TIME_OPTIONS).alias("value"),
    )
