"""Grouped aggregates with mergeable partial results, so a stored rollup can be updated incrementally."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from swipewatch.operators.joins import estimate_broadcast_bytes, join_smaller
from swipewatch.sources.manifest import IdempotencyKey
from swipewatch.sources.scratch import materialize_with_stats
from swipewatch.sources.tables import KeyedTable


@dataclass(frozen=True)
class Rollup:
    """Per-key sums and maxima, by output column name, and the columns ``derived`` from them. Nulls are ignored."""

    keys: Sequence[str]
    sums: Mapping[str, Column]
    maxima: Mapping[str, Column] = field(default_factory=dict)
    derived: Mapping[str, Column] = field(default_factory=dict)

    def aggregates(self) -> dict[str, Column]:
        """Return the aggregate expressions by output column name."""
        sums = {name: F.sum(value) for name, value in self.sums.items()}
        return sums | {name: F.max(value) for name, value in self.maxima.items()}

    def of(self, rows: DataFrame) -> DataFrame:
        """Aggregate ``rows`` to one row per key."""
        grouped = rows.groupBy(*self.keys).agg(
            *(value.alias(name) for name, value in self.aggregates().items())
        )
        return grouped.withColumns(dict(self.derived))

    def beside(self, rows: DataFrame, order: str) -> DataFrame:
        """Add the per-key aggregates to every row. Each key runs in one task, so this is unsuitable for hot keys.

        ``order`` does not affect the result. It lets a subsequent window with the same ordering reuse the sort.
        """
        ordered_window = Window.partitionBy(*self.keys).orderBy(order)
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        result = rows.withColumns(
            {
                name: value.over(unbounded_window)
                for name, value in self.aggregates().items()
            }
        )
        return result.withColumns(dict(self.derived))

    def as_partials(self, rows: DataFrame) -> DataFrame:
        """Add each row's contribution to the aggregates, turning it into a single-row partial aggregate."""
        return rows.withColumns({**self.sums, **self.maxima})

    def merging(self) -> "Rollup":
        """Return a rollup that merges this rollup's partial aggregates."""
        return replace(
            self,
            sums={name: col(name) for name in self.sums},
            maxima={name: col(name) for name in self.maxima},
        )

    def add_to(
        self, table: KeyedTable, rows: DataFrame, idempotency_key: IdempotencyKey
    ) -> None:
        """Merge ``rows`` into the stored rollup once per idempotency key, upserting only the affected keys."""
        if not table.has(idempotency_key):
            table.upsert(self.added_to(table, rows), idempotency_key)

    def added_to(self, table: KeyedTable, rows: DataFrame) -> DataFrame:
        """Return the stored rollup merged with ``rows``, for the affected keys. Only the affected dates are read."""
        changes = self.of(rows)
        if not table.exists():
            return changes
        # Safe to collect: there is at most one value per calendar day.
        date_aggs = {"days": collect_set(table.dated_by)} if table.dated_by else {}
        changes, stats = materialize_with_stats(
            changes, size=estimate_broadcast_bytes(self.keys), **date_aggs
        )

        def filter_affected_keys(stored: DataFrame) -> DataFrame:
            if table.dated_by:
                stored = stored.filter(col(table.dated_by).isin(stats["days"]))
            return join_smaller(
                stored,
                changes.select(*self.keys),
                self.keys,
                "left_semi",
                size=stats["size"],
            )

        return self.merging().of(
            table.read_keys(filter_affected_keys).unionByName(changes)
        )
