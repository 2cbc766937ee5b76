"""Layout of the job output directory: tables and their keys, model paths and checkpoint paths."""

from collections.abc import Mapping
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from swipewatch.sources.buckets import BucketedTable
from swipewatch.sources.connectors import Connector
from swipewatch.sources.schemas import ARRIVAL_ORDER, HISTORY_KEY, OFFSET_KEY
from swipewatch.sources.scratch import scratch_path
from swipewatch.sources.tables import KeyedTable, Table


class KeyedTableSpec(NamedTuple):
    """Constructor arguments for a :class:`KeyedTable`."""

    key: tuple[str, ...]
    newest_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    dated_by: str | None = None


KEYED_TABLES = {
    "alert_decisions": KeyedTableSpec(("alert_id", "decision_id")),
    "decoded_messages": KeyedTableSpec(OFFSET_KEY),
    "feature_store": KeyedTableSpec(HISTORY_KEY),
    "flagged_transactions": KeyedTableSpec(
        ("is_reviewed", "timestamp", "transaction_id"), partition_by=("is_reviewed",)
    ),
    "fraud_alerts": KeyedTableSpec(("alert_id",), ARRIVAL_ORDER),
    "history_amendments": KeyedTableSpec(HISTORY_KEY, ARRIVAL_ORDER),
    "ingest_health": KeyedTableSpec(("topic_partition", "hour_start")),
    "location_metrics": KeyedTableSpec(("location", "date"), dated_by="date"),
    "location_user_sketches": KeyedTableSpec(("location", "date")),
    "location_windows": KeyedTableSpec(
        ("location", "window_start", "date"), dated_by="date"
    ),
    "merchant_metric_corrections": KeyedTableSpec(("merchant", "date")),
    "merchant_metrics": KeyedTableSpec(("merchant", "date"), dated_by="date"),
    "merchant_statistics": KeyedTableSpec(("merchant",)),
    "predictions": KeyedTableSpec(("transaction_id",), ARRIVAL_ORDER),
    "spending_sessions": KeyedTableSpec(
        ("user_id", "first_time", "last_time", "date"), dated_by="date"
    ),
    "trailing_scores": KeyedTableSpec(("transaction_id",)),
    "transactions": KeyedTableSpec(("transaction_id",), ARRIVAL_ORDER),
    "transactions_by_user": KeyedTableSpec(HISTORY_KEY, ARRIVAL_ORDER),
    "unique_transactions": KeyedTableSpec(OFFSET_KEY),
    "user_activity_metrics": KeyedTableSpec(("user_id", "date"), dated_by="date"),
    "user_merchant_statistics": KeyedTableSpec(("user_id", "merchant")),
    "user_profiles": KeyedTableSpec(("user_id",)),
    "user_statistics": KeyedTableSpec(("user_id",)),
    "velocity_alerts": KeyedTableSpec(("transaction_id",)),
}
BUCKETED_TABLES = {"transactions_by_time": "date_bucket"}
# Rows in these tables routinely change keys. Deletes are not replicated, so a mirror would keep both versions.
UNMIRRORABLE_TABLES = {
    "alert_decisions",
    "flagged_transactions",
    "merchant_metric_corrections",
    "spending_sessions",
}


class Warehouse:
    """Named tables under a root directory. Defaults to scratch storage that lasts until the application exits.

    ``mirrors`` maps keyed table names to external stores into which their new rows are also upserted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        mirrors: Mapping[str, Connector] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark)
        self._mirrors = {
            name: connector.for_table(name)
            for name, connector in (mirrors or {}).items()
        }
        # Reuse table instances: each caches its latest manifest, which avoids listing all manifests in every batch.
        self._keyed = cache(self._open_keyed)
        self._plain = cache(partial(Table, spark))
        if unkeyed := self._mirrors.keys() - KEYED_TABLES.keys():
            raise ValueError(
                f"only keyed tables can be mirrored, not {', '.join(sorted(unkeyed))}"
            )
        if unmirrorable := self._mirrors.keys() & UNMIRRORABLE_TABLES:
            raise ValueError(
                f"a mirror would keep the rows that are removed from {', '.join(sorted(unmirrorable))}"
            )

    @classmethod
    def of(cls, spark: SparkSession, output: "Output") -> "Warehouse":
        """Resolve a job's ``output`` argument to a warehouse."""
        return output if isinstance(output, cls) else cls(spark, output)

    def keyed(self, name: str) -> KeyedTable:
        """Return a table registered in :data:`KEYED_TABLES`."""
        return self._keyed(name, KEYED_TABLES[name])

    def bucketed(self, name: str) -> BucketedTable:
        """Return a table registered in :data:`BUCKETED_TABLES`."""
        return BucketedTable(self.spark, self.path(name), BUCKETED_TABLES[name])

    def plain(self, name: str) -> Table:
        """Return an unkeyed table for appends or full overwrites."""
        return self._plain(self.path(name))

    def activity(self, stream_name: str) -> Table:
        """Return the log of payments ingested by a stream, each with its ``date``."""
        return self._plain(self.path(f"activity/{stream_name}"), dated_by="date")

    def quarantine(self, job_name: str) -> KeyedTable:
        """Return a job's table of rejected messages, keyed by topic partition and offset."""
        return self._keyed(f"quarantine/{job_name}", KeyedTableSpec(OFFSET_KEY))

    def table(self, name: str) -> Table | BucketedTable:
        """Look up a table of any type by name."""
        if name in KEYED_TABLES:
            return self.keyed(name)
        if name in BUCKETED_TABLES:
            return self.bucketed(name)
        if name.startswith("quarantine/"):
            return self.quarantine(name.removeprefix("quarantine/"))
        return self.plain(name)

    def model_dir(self, name: str = "fraud") -> str:
        """Return the directory that stores a model's versions."""
        return self.path(f"models/{name}")

    def checkpoint_dir(self, job_name: str) -> str:
        """Return the checkpoint directory of a resumable job."""
        return self.path(f"checkpoints/{job_name}")

    def path(self, name: str) -> str:
        """Return a path under the warehouse root."""
        return f"{self.root}/{name}"

    def _open_keyed(self, name: str, spec: KeyedTableSpec) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path(name), *spec, mirror=self._mirrors.get(name)
        )


Output = str | Warehouse | None
