"""Detection of resent messages that share a transaction id but have conflicting payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    count,
    max_by,
    min_by,
    struct,
    when,
)

from swipewatch.functions.flags import is_true
from swipewatch.plans.ingestion.decoding import read_messages
from swipewatch.sources.inputs import Inputs
from swipewatch.sources.messages import MESSAGE_FIELDS
from swipewatch.sources.schemas import ARRIVAL_ORDER

COMPARED_FIELDS = tuple(name for name in MESSAGE_FIELDS if name != "transaction_id")


def _has_multiple_values(col_name: str) -> Column:
    is_partly_null = count(col_name).between(1, count("*") - 1)
    return is_partly_null | is_true(F.min(col_name) != F.max(col_name))


def conflicting_resends(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find payments with conflicting messages and list the fields that changed.

    A resend should be an exact duplicate. The tables keep one version per id, so an amount increased after the
    first message was accepted would otherwise go undetected.
    """
    arrival_order = struct(*ARRIVAL_ORDER)
    changed_fields = array_compact(
        array(*(when(_has_multiple_values(name), name) for name in COMPARED_FIELDS))
    )
    by_id = read_messages(spark, inputs).groupBy("transaction_id")
    comparison = by_id.agg(
        count("*").alias("message_count"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        min_by("amount", arrival_order).alias("first_amount"),
        max_by("amount", arrival_order).alias("last_amount"),
        changed_fields.alias("changed_fields"),
    )
    return comparison.filter(array_size("changed_fields") > 0)
