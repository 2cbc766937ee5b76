"""Read input tables and conform them to their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.session import create_small_dataframe
from swipewatch.sources.buckets import BucketedTable
from swipewatch.sources.connectors import Connector
from swipewatch.sources.schemas import INPUT_TABLES, ddl
from swipewatch.sources.tables import Table
from swipewatch.sources.warehouse import Warehouse

Inputs = str | Connector


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of an input table. Raise ValueError if any are missing."""
    schema = INPUT_TABLES[table]
    missing_columns = schema.keys() - set(df.columns)
    if missing_columns:
        raise ValueError(
            f"{table} lacks the declared columns: {', '.join(sorted(missing_columns))}"
        )
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


def find_maintained_table(
    spark: SparkSession, inputs: Inputs, table: str
) -> Table | BucketedTable | None:
    """Return the table if ``inputs`` is the output folder of a job that has written it, otherwise None."""
    if isinstance(inputs, Connector):
        return None
    maintained_table = Warehouse(spark, inputs).table(table)
    return maintained_table if maintained_table.exists() else None


def read_input(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    """Read an input table with its declared schema.

    ``inputs`` is a folder containing ``<table>.parquet``, the output folder of a job that maintains the table,
    or a connector to an external store.
    """
    if isinstance(inputs, Connector):
        return conform_to_schema(inputs.for_table(table).read(spark), table)
    if maintained_table := find_maintained_table(spark, inputs, table):
        # Declared columns that have never been written are filled with nulls.
        empty_df = create_small_dataframe(spark, [], ddl(table))
        return conform_to_schema(
            maintained_table.read().unionByName(empty_df, allowMissingColumns=True),
            table,
        )
    return conform_to_schema(spark.read.parquet(f"{inputs}/{table}.parquet"), table)


def read_history_and_profiles(
    spark: SparkSession, inputs: Inputs
) -> tuple[DataFrame, DataFrame]:
    """Read the transaction history and user profiles used to compute features."""
    return read_input(spark, inputs, "transactions_by_user"), read_input(
        spark, inputs, "user_profiles"
    )
