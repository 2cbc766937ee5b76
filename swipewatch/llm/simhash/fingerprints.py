"""64-bit SimHash fingerprints of word shingles (Charikar 2002)."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from xxhash import xxh64_digest

from swipewatch.llm.tasks import prepare_workers, slice_batches

SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the shingles' XXH64 hashes as a signed integer, or 0 if there are no words.

    ASCII letters are lower-cased and words are split on ASCII whitespace. Text shorter than a shingle forms one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.frombuffer(
        b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, 64)
    return int.from_bytes(
        np.packbits(2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)).tobytes(),
        "big",
        signed=True,
    )


def with_fingerprints(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column with its ``fingerprint``. Null text is treated as empty."""
    prepare_workers(df.sparkSession)

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            fingerprints = [
                fingerprint(text or b"", shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield batch.append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            ).drop_columns("text")

    schema = StructType(
        [*df.drop("text").schema, *StructType.fromDDL("fingerprint long")]
    )
    return df.withColumn("text", col("text").cast("binary")).mapInArrow(
        compute_fingerprints, schema
    )
