"""Feature extraction for two disjoint views of a document: text content and page metadata.

Each view is a fixed-width vector quantized to one byte per feature, so training rounds do not need to re-read the
texts.
"""

import math
import string
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from swipewatch.llm.tasks import prepare_workers

CHARACTERS = 128
TRIGRAMS = 256
WORD_LENGTHS = 16
STYLES = 6
LEVELS = 10
SOURCES = 64
LANGUAGES = 16
SCALE = 24
MEASURES = 4
VIEW_WIDTHS = {
    "content": CHARACTERS + TRIGRAMS + WORD_LENGTHS + STYLES * LEVELS,
    "metadata": SOURCES + LANGUAGES + MEASURES * SCALE,
}
# Input columns for the metadata view. Missing columns are treated as null.
METADATA_COLUMNS = {"source": "binary", "lang": "binary", "n_chars": "long"}

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CAPITALS, _PUNCTUATION, _DIGITS = (
    np.frombuffer(chars.encode(), np.uint8)
    for chars in (string.ascii_uppercase, string.punctuation, string.digits)
)


def extract_content_view(text: bytes) -> bytes:
    """Encode the frequencies of characters, hashed character trigrams and word lengths, plus six style metrics."""
    data = np.frombuffer(text, np.uint8)
    data_u32 = data.astype(np.uint32)
    trigram_hashes = (
        data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    ) * _HASH_MULTIPLIER >> 24
    word_lengths = np.diff(np.flatnonzero(data <= 32), prepend=-1, append=len(data)) - 1
    char_freqs, trigram_freqs, length_freqs = (
        np.bincount(np.minimum(values, num_bins - 1), minlength=num_bins)
        / max(len(values), 1)
        for values, num_bins in (
            (data, CHARACTERS),
            (trigram_hashes, TRIGRAMS),
            (word_lengths, WORD_LENGTHS),
        )
    )
    words = text.split()
    style_metrics = [
        char_freqs[_CAPITALS].sum(),
        char_freqs[_PUNCTUATION].sum(),
        char_freqs[_DIGITS].sum(),
        trigram_freqs @ trigram_freqs,
        _duplicate_ratio(words) ** 2,
        _duplicate_ratio(list(pairwise(words))) ** 2,
    ]
    # Square roots preserve small frequencies when quantized. Thermometer encoding lets a linear model learn thresholds.
    levels = (LEVELS * np.sqrt(style_metrics)[:, None] - np.arange(LEVELS)).clip(0, 1)
    features = np.append(
        np.sqrt(np.concatenate([char_freqs, trigram_freqs, length_freqs])), levels
    )
    return np.rint(255 * features).astype(np.uint8).tobytes()


def _duplicate_ratio(items: list) -> float:
    return 1 - len(set(items)) / len(items) if items else 0.0


def extract_metadata_view(
    text: bytes, source: bytes | None, lang: bytes | None, n_chars: int | None
) -> bytes:
    """One-hot encode buckets of source, language, recorded size, line count, mean line length and compression ratio."""
    num_lines = text.count(b"\n") + 1
    compression_ratio = len(text) / len(zlib.compress(text, 1))
    log_sizes = (
        math.log2(1 + max(n_chars or 0, 0)),
        math.log2(num_lines),
        math.log2(1 + len(text) / num_lines),
    )
    features = bytearray(VIEW_WIDTHS["metadata"])
    features[zlib.crc32(source or b"") % SOURCES] = features[
        SOURCES + zlib.crc32(lang or b"") % LANGUAGES
    ] = 255
    for i, log_value in enumerate((*log_sizes, 4 * math.log2(1 + compression_ratio))):
        features[SOURCES + LANGUAGES + i * SCALE + min(int(log_value), SCALE - 1)] = 255
    return bytes(features)


def extract_views(documents: DataFrame) -> Column:
    """Return a struct of ``content`` and ``metadata`` features for each full document. Null text counts as empty."""
    prepare_workers(documents.sparkSession)

    @arrow_udf("struct<content: binary, metadata: binary>")
    def featurize(
        texts: pa.Array, sources: pa.Array, langs: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        content, metadata = [], []
        for text_scalar, *metadata_values in zip(
            texts, sources.to_pylist(), langs.to_pylist(), sizes.to_pylist()
        ):
            text = text_scalar.as_py() or b""
            content.append(extract_content_view(text))
            metadata.append(extract_metadata_view(text, *metadata_values))
        return pa.StructArray.from_arrays(
            [pa.array(view, pa.binary()) for view in (content, metadata)], VIEW_WIDTHS
        )

    input_columns = set(documents.columns)
    metadata_columns = (
        (col(name) if name in input_columns else lit(None)).cast("string")
        for name in METADATA_COLUMNS
    )
    typed_columns = (
        column.try_cast(data_type)
        for column, data_type in zip(metadata_columns, METADATA_COLUMNS.values())
    )
    return featurize(col("text").cast("binary"), *typed_columns)


def decode_feature_matrix(encoded: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    """Decode one view's quantized vectors into a matrix with one row per vector and values in [0, 1]."""
    return np.frombuffer(b"".join(encoded.to_pylist()), np.uint8).reshape(
        -1, VIEW_WIDTHS[view]
    ) / np.float32(255)
