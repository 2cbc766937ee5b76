"""All-time user-merchant statistics, maintained incrementally."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, lit, xxhash64

from swipewatch.features.pairs import pair_rollup
from swipewatch.functions.clock import utc_month
from swipewatch.sources import files
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.manifest import IdempotencyKey
from swipewatch.sources.schemas import HISTORY_KEY
from swipewatch.sources.scratch import scratch_path
from swipewatch.sources.tables import KeyedTable
from swipewatch.sources.warehouse import Output, Warehouse

PAIR_SCHEMA = """
    user_id string, merchant string, user_merchant_txn_count bigint, user_merchant_avg_amount double,
    user_merchant_max_amount double, user_merchant_stddev_amount double
"""
_CHECKSUM_COLUMNS = (*HISTORY_KEY, "merchant", "amount")


def _checksum() -> Column:
    return coalesce(bit_xor(xxhash64(*_CHECKSUM_COLUMNS)), lit(0))


def merge_load(stats_table: KeyedTable, payments: DataFrame, load_name: str) -> None:
    """Merge a load into the stored statistics idempotently, skipping it if ``load_name`` was already merged.

    The table stores exact sums, so earlier loads are not reread and load order does not matter. It does not track
    per-load contributions, so redelivering a load with a different checksum raises ``ValueError``.
    """
    checksum = payments.agg(_checksum()).first()[0]
    previous_checksum = stats_table.last_delivered(load_name)
    if previous_checksum not in (None, checksum):
        raise ValueError(
            f"the load {load_name} has changed since it was merged; rebuild in a new output folder"
        )
    pair_rollup().add_to(
        stats_table,
        payments.dropna(subset="merchant"),
        IdempotencyKey(load_name, checksum),
    )


def user_merchant_statistics_refresh(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Update the all-time user-merchant statistics from history delivered in complete calendar months."""
    history = read_input(spark, inputs, "transactions_by_user").select(
        *_CHECKSUM_COLUMNS
    )
    stats_table = Warehouse.of(spark, output).keyed("user_merchant_statistics")
    staging_path = scratch_path(spark)
    # The history is unordered, so partition it into monthly loads in a single pass.
    history.withColumn("month", utc_month()).write.parquet(
        staging_path, partitionBy="month"
    )
    for partition_path in files.glob(spark, f"{staging_path}/month=*"):
        merge_load(
            stats_table,
            spark.read.schema(history.schema).parquet(partition_path),
            partition_path.rpartition("=")[2],
        )
    return stats_table.read(PAIR_SCHEMA)
