"""Store intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from swipewatch.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session uses a local master."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. Only local mode may fall back to the system temp folder."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so it does not accumulate across micro-batches."""
    with files.temporary_folder(spark, shared_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path that is cleaned up when the :func:`scratch_scope` or application exits."""
    parent = _scope.get() or files.create_application_folder(
        spark, shared_folder(spark)
    )
    return f"{parent}/{files.unique_name()}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once by writing them to scratch storage and reading them back.

    This truncates the lineage. The Parquet copy also provides column pruning and accurate size statistics, which
    Spark uses to plan broadcast joins. Reading it with ``spark`` detaches a micro-batch from its streaming
    session, where adaptive query execution may be disabled.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark)
    # The space saved by dictionary encoding is not worth the write time for a short-lived copy.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_stats(
    rows: DataFrame, spark: SparkSession | None = None, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Call :func:`materialize` and return the result along with its global aggregates."""
    # An Observation would avoid the second pass, but in Spark 4.1 using one breaks newly fitted ML models.
    materialized_df = materialize(rows, spark)
    return (
        materialized_df,
        materialized_df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict(),
    )
