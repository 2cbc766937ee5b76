"""Test helpers for building input tables and comparing results."""

import io
import json
import math
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from swipewatch.sources.schemas import INPUT_TABLES
from swipewatch.specifications import load_specification

START = datetime(2025, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "float": pa.float32(),
    "double": pa.float64(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return START + timedelta(**offset)


def make_payment(
    transaction_id: str, timestamp: datetime, amount: str | None = "10.00", **overrides
) -> dict:
    """Build a row for the payment tables."""
    defaults = {
        "user_id": "ann",
        "merchant": "Bakery",
        "location": "Town",
        "card_type": "blue",
        "card_present": True,
    }
    base_fields = {
        "transaction_id": transaction_id,
        "timestamp": timestamp,
        "amount": amount and Decimal(amount),
    }
    return base_fields | defaults | overrides


def make_message(
    offset: int, row: dict, received_at: datetime | None = None, partition: int = 0
) -> dict:
    """Build a topic message with a JSON payment payload. `received_at` defaults to the payment's event time."""
    payload = {**row, "timestamp": row["timestamp"].replace(tzinfo=None).isoformat()}
    return {
        "topic_partition": partition,
        "topic_offset": offset,
        "received_at": received_at or row["timestamp"],
        "message_value": json.dumps(payload, default=float),
    }


def append_input_file(input_dir: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Append a Parquet file to an input table. Streaming sources read the files in call order."""
    table_dir = Path(input_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / "_arriving"
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in INPUT_TABLES[table].items()
        }
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), staging_path)
    os.utime(staging_path, (at(seconds=file_index).timestamp(),) * 2)
    staging_path.rename(table_dir / f"{file_index:04d}.parquet")


def write_inputs(input_dir: Path | str, **tables: Sequence[dict]) -> str:
    """Write all input tables and return their directory. Unspecified tables are empty."""
    for table in INPUT_TABLES:
        append_input_file(input_dir, table, tables.get(table, []))
    return str(input_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark session configs, unsetting them on exit."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def query(input_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in `input_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(input_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(sql))


def read_input_rows(input_dir: str, table: str) -> list[dict]:
    """Read all rows of an input table."""
    return pq.read_table(Path(input_dir, f"{table}.parquet")).to_pylist()


def run_specification(name: str, input_dir: str) -> pa.Table:
    """Run the named SQL specification in DuckDB and return its result."""
    return query(input_dir, load_specification(name))


def to_rows(result: DataFrame | pa.Table | Sequence[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def column_by_key(
    result: DataFrame | pa.Table | Sequence[dict],
    column: str,
    by: str = "transaction_id",
) -> dict:
    """Return a dict of `column` values keyed by the `by` column, which must be unique."""
    rows = to_rows(result)
    values = {row[by]: row[column] for row in rows}
    assert len(values) == len(rows), f"{by} is not unique"
    return values


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def job_name(job: Callable) -> str:
    return job.__name__


def _sort_key(row: dict) -> tuple:
    """Build a sort key with exact values first, so floating-point error does not affect row order."""
    values = [
        row[name].timestamp() if isinstance(row[name], datetime) else row[name]
        for name in sorted(row)
    ]
    exact_values = [
        repr(value)
        for name, value in zip(sorted(row), values)
        if not isinstance(row[name], (float, list))
    ]
    return exact_values, [
        f"{value:.6g}" for value in values if isinstance(value, float)
    ]


def _same(actual, wanted) -> bool:
    if isinstance(actual, float) and wanted is not None:
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list) and isinstance(wanted, list):
        return len(actual) == len(wanted) and all(map(_same, actual, wanted))
    return actual == wanted


def _normalize_arrow_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_same_rows(actual, wanted) -> None:
    """Assert rows match in any order (float tolerance 1e-9). Also compare schemas when checking against a SQL result."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(actual, pa.Table) and isinstance(wanted, pa.Table):
        schemas = [
            [(field.name, _normalize_arrow_type(field.type)) for field in table.schema]
            for table in (actual, wanted)
        ]
        assert schemas[0] == schemas[1], f"columns {schemas[0]} instead of {schemas[1]}"
    actual, wanted = (sorted(to_rows(rows), key=_sort_key) for rows in (actual, wanted))
    assert len(actual) == len(wanted), f"{len(actual)} rows instead of {len(wanted)}"
    for actual_row, expected_row in zip(actual, wanted):
        mismatches = {
            name: (actual_row.get(name), expected_row.get(name))
            for name in actual_row | expected_row
            if not _same(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(actual, wanted) {mismatches} in {expected_row}"


def pairwise_auc(
    rows: Sequence[dict], score_col: str, label_col: str = "label"
) -> float:
    """Compute ROC AUC by brute force as the fraction of correctly ranked positive-negative pairs. Ties count as half."""
    positives, negatives = (
        [row[score_col] for row in rows if bool(row[label_col]) is label]
        for label in (True, False)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant_pairs / (len(positives) * len(negatives))
