"""Encode text columns as SentencePiece token ids and decode them back to text."""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from swipewatch.llm.frames import AliasedFrame
from swipewatch.llm.pieces.viterbi import stream_ids
from swipewatch.llm.pieces.vocabulary import SPACE, Vocabulary
from swipewatch.llm.tasks import (
    BoundedCache,
    id_bytes,
    decode_id_lists,
    prepare_workers,
    slice_batches,
)

_WORD_PATTERN = re.compile(f"{SPACE}*+[^{SPACE}]*+")


def encode_texts(
    documents: DataFrame, model_file: str, *, verify: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, encoded with the SentencePiece model in ``model_file``.

    ``verify`` decodes the ids again and adds ``round_trip``, which is false where encoding is lossy, such as for
    a literal ``▁``, which decodes to a space. No shuffle is required.

    Null text yields null ids, empty text yields an empty array, and text is never truncated. Each row is encoded
    independently, including duplicates. Other columns are preserved unless they share a name with an output column.
    """
    aliased = AliasedFrame(documents)
    df = aliased.rows.withColumn("text", aliased["text"].cast("binary")).drop(
        aliased.alias("text")
    )
    output_fields = StructType.fromDDL(
        "token_ids array<int>" + ", round_trip boolean" * verify
    )
    model = _broadcast_model(df, model_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(model.value)
        for batch in slice_batches(batches):
            ids = codec.encode_all(batch["text"])
            encoded = batch.drop_columns("text").append_column("token_ids", ids)
            if verify:
                matches_input = pc.equal(
                    codec.decode_all(ids).cast(pa.binary()), batch["text"]
                )
                encoded = encoded.append_column(
                    "round_trip", matches_input.fill_null(True)
                )
            yield encoded

    schema = StructType([*df.drop("text").schema, *output_fields])
    return aliased.restore(df.mapInArrow(encode_batches, schema), *output_fields.names)


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``.

    A null array yields null text. Control ids are skipped, null or out-of-vocabulary ids decode to the model's
    unknown marker, and invalid UTF-8 becomes U+FFFD. Other columns are preserved, except an existing ``text`` column.
    """
    aliased = AliasedFrame(encoded)
    df = aliased.rows.withColumnRenamed(aliased.alias("token_ids"), "token_ids")
    model = _broadcast_model(df, model_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(model.value)
        for batch in batches:
            yield batch.append_column(
                "text", codec.decode_all(batch["token_ids"])
            ).drop_columns("token_ids")

    schema = StructType(
        [*df.drop("token_ids").schema, *StructType.fromDDL("text string")]
    )
    return aliased.restore(df.mapInArrow(decode_batches, schema), "text")


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    prepare_workers(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())


class SentencePieceCodec:
    """Per-worker encoder and decoder. The ``sentencepiece`` processor is used only for text normalization."""

    def __init__(self, serialized: bytes):
        self.vocabulary = Vocabulary(serialized)
        self._normalize = SentencePieceProcessor(model_proto=serialized).normalize
        self._word_ids = BoundedCache(self._search).__getitem__
        self._surfaces = pa.array(self.vocabulary.surfaces, pa.binary())

    def encode(self, text: str) -> bytes:
        """Encode one text. If no piece spans two words, all paths converge at word boundaries, so ids are cached per word."""
        normalized = self._normalize(text)
        if self.vocabulary.pieces_span_words:
            return self._search(normalized)
        return b"".join(map(self._word_ids, _WORD_PATTERN.findall(normalized)))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        ids = decode_id_lists(
            [
                self.encode(text.decode(errors="replace"))
                for text in texts.fill_null(b"").to_pylist()
            ]
        )
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decode_all(self, ids: pa.Array) -> pa.Array:
        in_vocabulary = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self._surfaces))
        )
        surfaces = self._surfaces.take(
            pc.if_else(
                in_vocabulary.fill_null(False), ids.values, self.vocabulary.unknown_id
            )
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, surfaces), b"")
        dummy_prefix = b" " * self.vocabulary.adds_space
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in joined.to_pylist()
        ]
        return pc.if_else(ids.is_null(), None, pa.array(texts, pa.string()))

    def _search(self, text: str) -> bytes:
        """Segment text, first splitting where all paths converge: at bigrams found in no piece, e.g. a letter and a newline."""
        vocabulary = self.vocabulary
        chunk_size = self.vocabulary.longest
        boundaries = (
            i
            for i in range(1, len(text))
            if text[i - 1 : i + 1] not in vocabulary.joined_pairs
        )
        if split_points := [
            i
            for i in boundaries
            if not vocabulary.alphabet.isdisjoint(text[i - 1 : i + 1])
        ]:
            return b"".join(
                [
                    self._word_ids(text[start:stop])
                    for start, stop in pairwise([0, *split_points, None])
                ]
            )
        if not vocabulary.alphabet.issuperset(text):
            return self._unknown(text)
        chunks = (text[i : i + chunk_size] for i in range(0, len(text), chunk_size))
        return b"".join(map(id_bytes, stream_ids(vocabulary, chunks)))

    def _unknown(self, text: str) -> bytes:
        byte_fallback = self.vocabulary.byte_ids
        return id_bytes(
            [byte_fallback[byte] for byte in text.encode()]
            if byte_fallback
            else [self.vocabulary.unknown_id]
        )


@lru_cache(maxsize=1)
def _get_codec(serialized: bytes) -> SentencePieceCodec:
    return SentencePieceCodec(serialized)
