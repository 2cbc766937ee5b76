"""Column helpers that the corpus operators share."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)


class AliasedFrame:
    """A caller's rows under neutral column names, so that no working column of an operator can clash with them."""

    def __init__(self, rows: DataFrame):
        self._names = {
            f"_carried_{place}": name for place, name in enumerate(rows.columns)
        }
        self.rows = rows.toDF(*self._names)

    def alias(self, name: str) -> str:
        """The neutral name of the caller's first column called ``name``."""
        for alias, original in self._names.items():
            if original == name:
                return alias
        raise ValueError(f"the input has no column {name!r}")

    def __getitem__(self, name: str) -> Column:
        return col(self.alias(name))

    def restore(self, worked: DataFrame, *results: str) -> DataFrame:
        """The caller's columns that ``worked`` still has, and then ``results``, which replace their namesakes."""
        replaced = {name.lower() for name in results}
        present = set(worked.columns)
        kept = {
            alias: name
            for alias, name in self._names.items()
            if alias in present and name.lower() not in replaced
        }
        return worked.select(*kept, *results).toDF(*kept.values(), *results)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. An expression inside a lambda is otherwise evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = lambda a, b: a + b
) -> Column:
    """The running totals, or maxima, of an array of non-negative numbers.

    The reach doubles in each step, so this takes n log n time where appending to an array would take n squared.
    """

    def step(totals: Column, level: Column) -> Column:
        reach = F.pow(2, level).cast("int")
        return transform(
            totals,
            lambda total, at: combine(total, coalesce(get(totals, at - reach), lit(0))),
        )

    def scan(numbers: Column) -> Column:
        levels = sequence(lit(0), log2(greatest(size(numbers), lit(1))).cast("int"))
        return aggregate(levels, numbers, step)

    return bind_once(values.cast("array<long>"), scan)
