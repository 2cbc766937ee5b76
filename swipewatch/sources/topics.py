"""Batch and streaming readers for the transaction topic, and streaming readers for other input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.sources import files
from swipewatch.sources.connectors import Connector
from swipewatch.sources.inputs import Inputs, conform_to_schema, read_input
from swipewatch.sources.schemas import OFFSET_KEY
from swipewatch.sources.tables import Table

TOPIC = "raw_transactions"

# Minimum input bytes per task, and the bytes per core at which file splits alone provide enough parallelism.
MIN_TASK_BYTES, SPLITTABLE_BYTES = 2**19, 2**24


def repartition_for_parsing(raw_df: DataFrame, input_dir: str) -> DataFrame:
    """Repartition a small topic table across cores. Parsing is slow, and its files may have only a row group or two."""
    spark = raw_df.sparkSession
    path = f"{input_dir}/{TOPIC}.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = files.folder_bytes(spark, path) if files.exists(spark, path) else 0
    num_tasks = min(num_cores, size_bytes // MIN_TASK_BYTES)
    return (
        raw_df.repartition(num_tasks, *OFFSET_KEY)
        if num_tasks > 1 and size_bytes < num_cores * SPLITTABLE_BYTES
        else raw_df
    )


def read_topic(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the stored topic as a batch DataFrame."""
    raw_df = read_input(spark, inputs, TOPIC)
    return (
        raw_df
        if isinstance(inputs, Connector)
        else repartition_for_parsing(raw_df, inputs)
    )


def file_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's files, oldest first, including files that are added later."""
    reader = spark.readStream.schema(
        spark.read.parquet(f"{input_dir}/{table}.parquet").schema
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark streams only directories and globs. The braces form a glob that also matches a single file.
    return conform_to_schema(reader.parquet(f"{input_dir}/{{{table}.parquet}}"), table)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the topic table's schema."""
    column_mapping = {
        "offset": "topic_offset",
        "partition": "topic_partition",
        "timestamp": "received_at",
        "key": "message_key",
        "value": "message_value",
    }
    return conform_to_schema(records.withColumnsRenamed(column_mapping), TOPIC)


def broker_stream(
    spark: SparkSession,
    source: Connector,
    starting_offsets: str,
    records_per_batch: int | None,
) -> DataFrame:
    """Stream the transaction topic from a broker. ``starting_offsets`` is ignored once a checkpoint exists."""
    reader = (
        spark.readStream.format(source.format)
        .option("startingOffsets", starting_offsets)
        .options(**source.options)
    )
    if records_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", records_per_batch)
    return from_kafka_records(reader.load())


def skip_initial_backlog(
    messages: DataFrame, input_dir: str, start_offsets: Table
) -> DataFrame:
    """Skip messages already in the topic directory on the first run, emulating a broker's ``latest`` offset."""
    backlog = read_input(messages.sparkSession, input_dir, TOPIC)
    start_offsets.seed(
        backlog.groupBy("topic_partition").agg(F.max("topic_offset").alias("skipped"))
    )
    joined_df = messages.join(start_offsets.read(), "topic_partition", "left")
    return joined_df.filter("skipped IS NULL OR topic_offset > skipped").drop("skipped")
