"""Parquet output tables with atomic, idempotent writes.

Parquet files are immutable, so every write goes to a new folder (a *part*) that is then committed to the table's
manifest. Write cost depends on the rows written, not on the table size. Nothing is overwritten or deleted;
:meth:`Table.unused_folders` lists the folders that a retention policy can remove.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when, xxhash64
from pyspark.sql.types import StructType

from swipewatch.operators.joins import can_broadcast
from swipewatch.operators.picks import last_per_key
from swipewatch.operators.sieve import split_by_bloom_filter
from swipewatch.operators.stacking import union_by_name
from swipewatch.operators.superseding import drop_superseded
from swipewatch.session import create_small_dataframe
from swipewatch.sources import files
from swipewatch.sources.connectors import Connector
from swipewatch.sources.manifest import IdempotencyKey, Manifest

# Compaction thresholds: the number of parts, and the ratio of their total size to that of the largest part.
MAX_PARTS, MAX_PILE_UP = 16, 4

_RUN = "_run"
_WRITE = "_write"
_PART = "_part"
_REMOVED = "_removed"
_METADATA_COLUMNS = (_RUN, _WRITE, _PART, _REMOVED)


class Part(NamedTuple):
    """The output folder of a single write, with its schema as JSON.

    ``write`` is a sequence number. Consecutive writes whose conflicts are resolved by version share a ``run``.
    Compacted parts store both numbers per row in metadata columns.
    """

    folder: str
    schema: dict
    bytes: int
    write: int = 0
    run: int = 0

    @property
    def columns(self) -> list[str]:
        """The column names in this part's schema."""
        return [field["name"] for field in self.schema["fields"]]

    @property
    def shape(self) -> frozenset[str]:
        """The set of column names, excluding metadata columns."""
        return frozenset(self.columns).difference(_METADATA_COLUMNS)


def _parse_parts(edition: dict) -> list[Part]:
    return [
        Part(**{"write": index, "run": index} | part)
        for index, part in enumerate(edition.get("parts", []))
    ]


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return (rows.filter(isnull(_REMOVED)) if _REMOVED in rows.columns else rows).drop(
        *_METADATA_COLUMNS
    )


def _compaction_start_index(parts: list[Part]) -> int:
    """Return the first index to compact. A large part is only included once newer parts total half its size."""
    start = len(parts) - 2
    while start > 0 and parts[start - 1].bytes <= 2 * sum(
        part.bytes for part in parts[start:]
    ):
        start -= 1
    return start


class Table:
    """A table that supports appends and full overwrites.

    Every write is partitioned by ``partition_by``. The string column ``dated_by`` is only used for partitioning
    during compaction: a single batch spans few days, but each compacted file would otherwise span all dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.dated_by = dated_by
        self._manifest = Manifest(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._manifest.read())

    def has(self, idempotency_key: IdempotencyKey) -> bool:
        """Return whether the batch with this idempotency key has already been committed."""
        last_batch = self.last_delivered(idempotency_key.source)
        return last_batch is not None and last_batch >= idempotency_key.number

    def last_delivered(self, source: str) -> int | None:
        """Return the latest committed batch number for ``source``, if any."""
        return self._manifest.read().get("deliveries", {}).get(source)

    def read(self, schema_ddl: str | None = None) -> DataFrame:
        """Read the current rows. With ``schema_ddl``, select only its columns and treat a missing table as empty."""
        parts = self._parts()
        if not parts:
            if schema_ddl is None:
                raise FileNotFoundError(f"no table has been written to {self.path}")
            return create_small_dataframe(self.spark, [], schema_ddl)
        rows = _drop_tombstones(self._combine(parts))
        return (
            rows
            if schema_ddl is None
            else rows.select(*StructType.fromDDL(schema_ddl).names)
        )

    def append(
        self, rows: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> DataFrame:
        """Append ``rows`` unless the batch is already committed. Return them, read back if they were written."""
        if idempotency_key and self.has(idempotency_key):
            return rows
        part = self._accept(rows)
        self._commit(
            lambda earlier: [*earlier, self._after(earlier, part)], idempotency_key
        )
        self._compact_if_due()
        return self._scan(part)

    def replace(
        self, rows: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Overwrite the table unless the batch is already committed. ``rows`` may derive from the table itself."""
        if not (idempotency_key and self.has(idempotency_key)):
            part = self._accept(rows)
            self._commit(lambda _: [part], idempotency_key)

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` if it does not exist yet."""
        if not self.exists():
            part = self._write(rows)
            self._commit(lambda parts: parts or [part])

    def compact(self, start: int = 0) -> None:
        """Compact the parts from index ``start`` onwards to speed up reads without changing their results."""
        snapshot = self._parts()
        retained = snapshot[:start]
        to_compact = snapshot[start:]
        if len(to_compact) > 1:
            compacted = [*retained, *self._fold(to_compact, is_all=not retained)]
            self._commit(
                lambda parts: (
                    compacted + parts[len(snapshot) :]
                    if parts[: len(snapshot)] == snapshot
                    else parts
                )
            )

    def unused_folders(self) -> list[str]:
        """List folders of superseded and uncommitted writes. They can be deleted once no running job uses them."""
        active_folders = {part.folder for part in self._parts()}
        folders = files.glob(self.spark, f"{self.path}/part-*")
        return [
            folder
            for folder in folders
            if folder.rpartition("/")[2] not in active_folders
        ]

    def folders(self) -> list[str]:
        """List the table's active folders. Each folder is immutable."""
        return [f"{self.path}/{part.folder}" for part in self._parts()]

    def _parts(self) -> list[Part]:
        return _parse_parts(self._manifest.read())

    def _compact_if_due(self) -> None:
        parts = self._parts()
        sizes = [part.bytes for part in parts]
        if sum(sizes) > MAX_PILE_UP * max(sizes):
            self.compact()
        elif len(parts) > MAX_PARTS:
            self.compact(_compaction_start_index(parts))

    def _accept(self, rows: DataFrame) -> Part:
        """Write incoming rows to a new, uncommitted part."""
        return self._write(rows)

    def _after(self, earlier: list[Part], part: Part) -> Part:
        """Return the part to commit after ``earlier``. Subclasses may assign sequence numbers here."""
        return part

    def _fold(self, parts: list[Part], is_all: bool) -> list[Part]:
        return [self._rewrite(self._combine(parts))]

    def _rewrite(self, rows: DataFrame) -> Part:
        if self.dated_by not in rows.columns:
            return self._write(rows)
        return self._write(rows.hint("rebalance", self.dated_by), self.dated_by)

    def _write(self, rows: DataFrame, *extra_partition_by: str) -> Part:
        folder = f"part-{files.unique_name()}"
        rows.write.parquet(
            f"{self.path}/{folder}",
            partitionBy=[*self.partition_by, *extra_partition_by] or None,
        )
        return Part(
            folder,
            rows.schema.jsonValue(),
            files.folder_bytes(self.spark, f"{self.path}/{folder}"),
        )

    def _commit(
        self,
        update_fn: Callable[[list[Part]], list[Part]],
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        """Apply ``update_fn`` to the latest list of parts, which may include concurrent writes, and commit it."""
        self._manifest.amend(
            lambda manifest: {
                "parts": [part._asdict() for part in update_fn(_parse_parts(manifest))],
                "deliveries": manifest.get("deliveries", {})
                | dict([idempotency_key] if idempotency_key else []),
            }
        )

    def _scan(self, part: Part) -> DataFrame:
        rows = self.spark.read.schema(StructType.fromJson(part.schema)).parquet(
            f"{self.path}/{part.folder}"
        )
        return (
            rows.select(*part.columns) if self.partition_by or self.dated_by else rows
        )

    def _combine(self, parts: list[Part]) -> DataFrame:
        return union_by_name([self._scan(part) for part in parts])


class KeyedTable(Table):
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert sets the columns it provides, including nulls, and leaves the row's other columns unchanged.
    The last write wins. Among consecutive writes that include the ``newest_by`` columns, the highest value of
    those wins instead, so updates may arrive out of order. A delete discards all earlier versions of its key.

    New rows are also replicated to the external keyed table ``mirror``. This happens before the commit, giving
    at-least-once delivery. Deletes are not replicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        dated_by: str | None = None,
        mirror: Connector | None = None,
    ):
        super().__init__(spark, path, partition_by, dated_by)
        self.key = list(key)
        self.newest_by = list(newest_by)
        self.mirror = mirror

    def upsert(
        self,
        rows: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        remove: DataFrame | None = None,
    ) -> DataFrame:
        """Atomically upsert ``rows`` and delete the keys in ``remove``. Keys must be unique across both inputs.

        Returns ``rows``, read back if they were written.
        """
        if remove is not None:
            rows = union_by_name(
                [rows, remove.select(*self.key, lit(True).alias(_REMOVED))]
            )
        return _drop_tombstones(self.append(rows, idempotency_key))

    def read_keys(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the current rows for the keys selected by ``key_filter``. Rows for other keys are never shuffled."""
        parts = self._parts()
        if len(parts) < 2:
            return key_filter(self.read())
        return _drop_tombstones(
            self._resolve(key_filter(union_by_name(self._numbered(parts))), parts)
        )

    def _accept(self, rows: DataFrame) -> Part:
        part = self._write(rows)
        if self.mirror:
            self.mirror.append_known_columns(_drop_tombstones(self._scan(part)))
        return part

    def _is_versioned(self, part: Part) -> bool:
        return bool(self.newest_by) and part.shape.issuperset(self.newest_by)

    def _after(self, earlier: list[Part], part: Part) -> Part:
        if not earlier:
            return part
        latest_part = max(earlier, key=lambda p: p.write)
        is_same_run = self._is_versioned(latest_part) and self._is_versioned(part)
        return part._replace(
            write=latest_part.write + 1, run=latest_part.run + (not is_same_run)
        )

    def _fold(self, parts: list[Part], is_all: bool) -> list[Part]:
        """Compact into one part per column set with the latest row per key, plus one for tombstones still needed.

        Rows with different column sets are not merged, so each column keeps its own version and compaction does
        not affect conflict resolution for later writes.
        """
        versions_df = union_by_name(self._numbered(parts))
        compacted = []
        if _REMOVED in versions_df.columns and not is_all:
            tombstones_by_key = versions_df.filter(col(_REMOVED)).groupBy(
                *self.key, _REMOVED
            )
            latest_tombstones_df = tombstones_by_key.agg(
                F.max(_RUN).alias(_RUN), F.max(_WRITE).alias(_WRITE)
            )
            compacted.append(self._rewrite(latest_tombstones_df)._replace(write=-1))
        for column_set in dict.fromkeys(
            part.shape for part in parts if part.write >= 0
        ):
            matching_parts = {
                index: part
                for index, part in enumerate(parts)
                if part.shape == column_set
            }
            latest_part = max(matching_parts.values(), key=lambda p: p.write)
            columns = [
                *(name for name in versions_df.columns if name in column_set),
                _RUN,
                _WRITE,
            ]
            rows = (
                self._surviving(versions_df)
                .filter(col(_PART).isin(*matching_parts))
                .select(*columns)
            )
            order_by = [
                _RUN,
                *(self.newest_by if self._is_versioned(latest_part) else []),
                _WRITE,
            ]
            latest_df = last_per_key(rows, self.key, order_by).select(*columns)
            compacted.append(
                self._rewrite(latest_df)._replace(
                    write=latest_part.write, run=latest_part.run
                )
            )
        return compacted

    def _numbered(self, parts: list[Part]) -> list[DataFrame]:
        def scan_with_metadata(index: int, part: Part) -> DataFrame:
            metadata = (
                {_PART: index}
                if _WRITE in part.columns
                else {_PART: index, _RUN: part.run, _WRITE: part.write}
            )
            return self._scan(part).selectExpr(
                "*", *(f"{value}L AS {name}" for name, value in metadata.items())
            )

        return [scan_with_metadata(index, part) for index, part in enumerate(parts)]

    def _combine(self, parts: list[Part]) -> DataFrame:
        if len(parts) == 1:
            return self._scan(parts[0])
        base_df, *delta_dfs = self._numbered(parts)
        changes_df = union_by_name(delta_dfs)
        mostly_unchanged = 2 * sum(part.bytes for part in parts[1:]) < parts[0].bytes
        if not mostly_unchanged:
            replace_whole_rows = all(
                part.shape == parts[0].shape and not self._is_versioned(part)
                for part in parts
            )
            if not replace_whole_rows or can_broadcast(self.spark, parts[0].bytes):
                return self._resolve(union_by_name([base_df, changes_df]), parts)
            latest_df = (
                changes_df if len(delta_dfs) == 1 else self._resolve(changes_df, parts)
            )
            return union_by_name(
                [drop_superseded(self._scan(parts[0]), changes_df, self.key), latest_df]
            )
        # Few keys have changed, so use a Bloom filter to avoid shuffling the bulk of the table.
        changed_df, unchanged_df = split_by_bloom_filter(
            base_df, self.key, changes_df.select(xxhash64(*self.key))
        )
        return union_by_name(
            [
                self._resolve(union_by_name([changed_df, changes_df]), parts),
                unchanged_df,
            ]
        )

    def _surviving(self, versions_df: DataFrame) -> DataFrame:
        """Keep only the row versions written after their key's latest tombstone, if it has one."""
        if _REMOVED not in versions_df.columns:
            return versions_df
        last_delete_write = F.max(when(col(_REMOVED), col(_WRITE))).over(
            Window.partitionBy(*self.key)
        )
        annotated_df = versions_df.withColumn(_REMOVED, last_delete_write)
        return annotated_df.filter(
            isnull(_REMOVED) | (col(_WRITE) > col(_REMOVED))
        ).drop(_REMOVED)

    def _resolve(self, versions_df: DataFrame, parts: list[Part]) -> DataFrame:
        """Merge row versions by key, taking each column from the highest-precedence version whose part has it."""
        columns = [
            name for name in versions_df.columns if name not in _METADATA_COLUMNS
        ]
        columns_by_parts = defaultdict(list)
        for name in columns:
            if name not in self.key:
                columns_by_parts[
                    tuple(
                        index for index, part in enumerate(parts) if name in part.shape
                    )
                ].append(name)
        precedence = self._precedence(parts)
        agg_exprs = [
            max_by(
                struct(*names), when(col(_PART).isin(*part_indices), precedence)
            ).alias(f"_group{group}")
            for group, (part_indices, names) in enumerate(columns_by_parts.items())
        ]
        resolved_df = self._surviving(versions_df).groupBy(*self.key).agg(*agg_exprs)
        return resolved_df.select(
            *self.key, *(f"_group{group}.*" for group in range(len(agg_exprs)))
        ).select(*columns)

    def _precedence(self, parts: list[Part]) -> Column:
        return (
            struct(_RUN, *self.newest_by, _WRITE)
            if any(map(self._is_versioned, parts))
            else col(_WRITE)
        )
