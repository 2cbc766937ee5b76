"""Connectors to external systems, using the Spark data sources on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

KAFKA = "kafka"
CASSANDRA = "org.apache.spark.sql.cassandra"


@dataclass(frozen=True)
class Connector:
    """A data source format and its options.

    ``{table}`` in an option value is a placeholder for the table name. ``table_names`` maps the names used by
    the jobs to those in the external store, where they differ.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    table_names: Mapping[str, str] = field(default_factory=dict)

    def for_table(self, table: str) -> "Connector":
        """Return a connector for a single table in the store."""
        name = self.table_names.get(table, table)
        return Connector(
            self.format,
            {
                key: value.replace("{table}", name)
                for key, value in self.options.items()
            },
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source as a batch DataFrame."""
        return spark.read.format(self.format).options(**self.options).load()

    def append(self, df: DataFrame) -> None:
        """Append rows. In a keyed store such as Cassandra this is an upsert."""
        df.write.format(self.format).options(**self.options).mode("append").save()

    def append_known_columns(self, df: DataFrame) -> None:
        """Append rows to an existing table, dropping columns that are not in its schema."""
        target_columns = set(self.read(df.sparkSession).columns)
        self.append(df.select(*(name for name in df.columns if name in target_columns)))

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that uses this connector as its sink."""
        return df.writeStream.format(self.format).options(**self.options)


def kafka_topic(bootstrap_servers: str, topic: str) -> Connector:
    """Create a connector to read from or write to a Kafka topic. Requires the ``spark-sql-kafka`` package."""
    return Connector(
        KAFKA,
        {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": topic,
            "topic": topic,
        },
    )


def cassandra_keyspace(keyspace: str, **table_names: str) -> Connector:
    """Create a connector for a Cassandra keyspace. Requires the Spark Cassandra connector and its host setting."""
    return Connector(CASSANDRA, {"keyspace": keyspace, "table": "{table}"}, table_names)


def parquet_folder(path: str) -> Connector:
    """Create a connector for a folder of Parquet files, for example as a substitute for a topic."""
    return Connector("parquet", {"path": path})
