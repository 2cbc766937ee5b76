"""File-level change detection for incremental processing of input tables."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.sources import files
from swipewatch.sources.connectors import Connector
from swipewatch.sources.inputs import Inputs, find_maintained_table

# Maps each file or folder of a table to a version stamp that changes if it is rewritten.
Snapshot = dict[str, int]


def take_snapshot(spark: SparkSession, inputs: Inputs, table: str) -> Snapshot | None:
    """Snapshot a table's file listing without reading rows. Return None for external stores, which expose none."""
    if isinstance(inputs, Connector):
        return None
    if maintained_table := find_maintained_table(spark, inputs, table):
        return dict.fromkeys(maintained_table.folders(), 0)
    return files.list_data_files(spark, f"{inputs}/{table}.parquet")


def is_append_only(previous: Snapshot | None, current: Snapshot) -> bool:
    """Return whether every entry in the previous snapshot is still present and unchanged."""
    return previous is not None and previous.items() <= current.items()


def read_appended_rows(
    spark: SparkSession, previous: Snapshot, current: Snapshot, schema_ddl: str
) -> DataFrame:
    """Read the columns in ``schema_ddl`` from only the files added since the previous snapshot."""
    return spark.read.schema(schema_ddl).parquet(
        *sorted(current.keys() - previous.keys())
    )
