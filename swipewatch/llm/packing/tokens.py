"""Tokenize documents with a ``tokenizers`` file and split them into chunks that fit in a sequence."""

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from swipewatch.llm.tasks import (
    CACHE_MAX_ENTRIES,
    BoundedCache,
    id_bytes,
    decode_id_lists,
    prepare_workers,
    slice_batches,
)

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
# The letters of Basic Latin, Latin-1 and Latin Extended-A, and the punctuation that may follow a word.
_LETTERS = frozenset(
    letter for letter in map(chr, range(0x180)) if letter.lower().isalpha()
)
_TRAILING_PUNCTUATION = b'.,;:!?)"#$%&*'
_WHITESPACE_PROBE = " It's  a\ttest,\n\n42\r\vé\f! "


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_id: int,
    *,
    with_ids: bool = True,
    remembered_words: int = CACHE_MAX_ENTRIES,
) -> DataFrame:
    """Tokenize each document in full, append ``eos_id``, and split only those longer than ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length``, ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers) and, if ``with_ids``, ``token_ids``.

    A null or empty text yields one chunk containing only ``eos_id``. Rows with a null or duplicate ``doc_id`` are
    still tokenized. Other columns are ignored. The tokenizer file only needs to exist on the driver. Each worker
    caches the token ids of up to ``remembered_words`` words, at about 150 bytes each.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    schema = StructType.fromDDL(_PIECE_SCHEMA + ", token_ids array<int>" * with_ids)
    arrow_schema = to_arrow_schema(schema)
    eos_bytes = id_bytes([eos_id])
    bytes_per_chunk = 4 * capacity

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _get_encoder(definition.value, remembered_words)
        for batch in slice_batches(batches):
            rows = []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            ):
                ids = encode(text or b"") + eos_bytes
                for offset in range(0, len(ids), bytes_per_chunk):
                    chunk = ids[offset : offset + bytes_per_chunk]
                    rows.append(
                        (
                            doc_id,
                            offset // bytes_per_chunk,
                            offset // 4,
                            len(chunk) // 4,
                            zlib.crc32(chunk),
                            chunk,
                        )
                    )
            *columns, chunks = map(list, zip(*rows))
            yield pa.record_batch(
                [*columns, decode_id_lists(chunks)] if with_ids else columns,
                schema=arrow_schema,
            )

    return documents.select(
        col("doc_id").cast("long"), col("text").cast("binary")
    ).mapInArrow(tokenize_batches, schema)


class CachedWordEncoder:
    """Encodes text word by word with a cache, for tokenizers that drop whitespace and split off punctuation.

    Most cache misses are cached words with trailing punctuation, or purely alphabetic words. The latter use a
    per-letter lookup table to bypass normalization and pre-tokenization, which are slower than the model itself.
    """

    def __init__(self, tokenizer: Tokenizer, remembered_words: int = CACHE_MAX_ENTRIES):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._word_ids = BoundedCache(self._new_word, remembered_words).__getitem__
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._processed = {
            ord(letter): "".join(part for part, _ in pre_tokenize(normalize(letter)))
            for letter in _LETTERS
        }

    def __call__(self, text: bytes) -> bytes:
        return b"".join(map(self._word_ids, text.split()))

    def _new_word(self, word: bytes) -> bytes:
        stripped = word.rstrip(_TRAILING_PUNCTUATION)
        decoded = stripped.decode(errors="replace")
        if not decoded or not _LETTERS.issuperset(decoded):
            return _encode(self._tokenizer, word)
        if stripped != word:
            return self._word_ids(stripped) + self._word_ids(word[len(stripped) :])
        return id_bytes(
            [
                token.id
                for token in self._model.tokenize(decoded.translate(self._processed))
            ]
        )


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return id_bytes(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, remembered_words: int) -> Callable[[bytes], bytes]:
    """Return the worker's encoder: a :class:`CachedWordEncoder` if it matches the tokenizer on a probe, else the tokenizer."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    full_encoder = partial(_encode, tokenizer)
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return full_encoder
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    punctuation_samples = (
        f"Ab{mark} é{mark}{mark}" for mark in _TRAILING_PUNCTUATION.decode()
    )
    probe = " ".join(
        [
            _WHITESPACE_PROBE,
            "".join(sorted(_LETTERS)),
            *punctuation_samples,
            *added_tokens,
        ]
    ).encode()
    word_encoder = CachedWordEncoder(tokenizer, remembered_words)
    return word_encoder if word_encoder(probe) == full_encoder(probe) else full_encoder
