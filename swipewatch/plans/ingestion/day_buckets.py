"""Ingestion of incoming payments into the day-bucketed table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from swipewatch.functions.clock import utc_date
from swipewatch.functions.money import stored_amount
from swipewatch.operators.picks import last_per_key, upsert_rows
from swipewatch.plans.ingestion.decoding import receive_messages
from swipewatch.session import run_concurrently
from swipewatch.sources.buckets import BucketedTable
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.schemas import ARRIVAL_ORDER
from swipewatch.sources.warehouse import Output, Warehouse

DAY_KEY = ("date_bucket", "timestamp", "transaction_id")


def newest_first() -> list[Column]:
    """Return the sort order for rows within a day bucket."""
    return [desc("timestamp"), asc("transaction_id")]


def get_or_seed_day_buckets(warehouse: Warehouse, inputs: Inputs) -> BucketedTable:
    """Return the day-bucketed table, seeding it from the input if it does not exist."""
    table = warehouse.bucketed("transactions_by_time")
    if not table.exists():
        table.replace_buckets(
            read_input(warehouse.spark, inputs, "transactions_by_time"), newest_first()
        )
    return table


def upsert_day_buckets(table: BucketedTable, messages: DataFrame) -> None:
    """Upsert valid messages into the buckets for their payment dates. Other buckets are neither read nor rewritten."""
    updates = messages.withColumns(
        {"date_bucket": utc_date(), "amount": stored_amount()}
    )
    # Safe to collect: there is one row per distinct date, regardless of message volume.
    days = [day for (day,) in updates.select("date_bucket").distinct().collect()]
    if days:
        stored = table.read().filter(col("date_bucket").isin(days))
        table.replace_buckets(
            upsert_rows(stored, last_per_key(updates, DAY_KEY, ARRIVAL_ORDER), DAY_KEY),
            newest_first(),
        )


def day_bucket_load(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Upsert incoming payments, including late arrivals, into the day-bucketed table by event date.

    The latest message per key sets the payment columns. Messages have no labels, so stored labels are preserved.
    """
    warehouse = Warehouse.of(spark, output)
    messages, table = run_concurrently(
        spark,
        lambda: receive_messages(spark, inputs, warehouse.quarantine("day_buckets")),
        lambda: get_or_seed_day_buckets(warehouse, inputs),
    )
    upsert_day_buckets(table, messages)
    return table.read()
