"""Utilities for operators that run Python on the executors."""

import io
import struct
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from swipewatch.sources import files
from swipewatch.sources.scratch import shared_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20
SLICE_BYTES = 2**20
CACHE_MAX_ENTRIES = 690_000
CACHE_MAX_KEY_LENGTH = 48
CACHE_LIFETIME = 8


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and set a small Arrow batch size unless one is already configured.

    Each text batch has several copies, in JVM off-heap memory and in the worker. At Spark's default batch size that
    is hundreds of megabytes per executor, not bounded by any heap limit. The batch size does not affect results.
    """
    _ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip so executors can import it without installing it. Runs once per session."""
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    path = f"{files.create_application_folder(spark, shared_folder(spark))}/{package_dir.name}-{files.unique_name()}.zip"
    files.create_file_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about one megabyte of ``column`` each, to bound a task's memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in runs(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES):
            yield batch.slice(start, stop - start)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of consecutive equal values."""
    starts = find_run_starts(values).tolist()
    return zip(starts, [*starts[1:], len(values)])


class BoundedCache(dict):
    """A cache that memoizes up to ``max_entries`` results of ``compute``.

    A hit costs one dictionary lookup and no Python call, which keeps word-by-word tokenization fast. Frequent keys
    tend to appear early, so a full cache does not evict entries. Instead it is cleared periodically, in case the key
    distribution has changed.
    """

    def __init__(self, compute: Callable, max_entries: int = CACHE_MAX_ENTRIES):
        self._compute = compute
        self._limit = max_entries
        self._misses = 0

    def __missing__(self, key: Sized):
        value = self._compute(key)
        self._misses += 1
        if self._misses % (CACHE_LIFETIME * self._limit) == 0:
            self.clear()
        if len(self) < self._limit and len(key) <= CACHE_MAX_KEY_LENGTH:
            self[key] = value
        return value


def decode_id_lists(encoded: Sequence[bytes]) -> pa.ListArray:
    """Decode byte strings of little-endian 32-bit integers into lists of token ids."""
    offsets = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(encoded), "<i4")
    )


def id_bytes(ids: Sequence[int]) -> bytes:
    """Encode token ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)
