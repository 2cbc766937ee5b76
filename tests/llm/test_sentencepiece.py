"""Tests for streaming Viterbi encoding: parity with the sentencepiece package and round trips."""

import random
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from swipewatch.llm.pieces.codec import SentencePieceCodec, decode_ids, encode_texts
from swipewatch.llm.pieces.viterbi import stream_ids
from swipewatch.llm.queries import encoded_documents
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_prose

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a   b ",
    " " * 70,
    "x" * 999,
    "=" * 301,
    "a\n\tb\0",
    "<s> <0x41>",
    "\U0001d518\U0001d518 梦é",
]


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def pair(request, model_file):
    """Return our codec and the reference processor. The unigram model uses the same pieces with synthetic scores."""
    model = ModelProto.FromString(Path(model_file).read_bytes())
    rng = random.Random(0)
    if request.param == "unigram":
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece in model.pieces:
            piece.score = -rng.randrange(256, 2048) / 128
    return SentencePieceCodec(model.SerializeToString()), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


def encode_to_ids(codec, text):
    return np.frombuffer(codec.encode(text), "<i4").tolist()


def test_token_ids_match_sentencepiece(pair):
    codec, reference = pair
    for text in [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 300),
        generate_prose(2, 300).replace(" ", ""),
    ]:
        assert encode_to_ids(codec, text) == reference.encode(text)


@settings(deadline=None, database=None)
@given(
    st.text(
        st.sampled_from("  aeinst.-")
        | st.characters(codec="utf-8", exclude_characters="▁"),
        max_size=80,
    )
)
def test_arbitrary_text_matches_sentencepiece_and_round_trips(pair, text):
    codec, reference = pair
    assert encode_to_ids(codec, text) == reference.encode(text)
    assert codec.decode_all(
        codec.encode_all(pa.array([text.encode()]))
    ).to_pylist() == [text]


def test_token_ids_are_emitted_incrementally(pair):
    vocabulary = pair[0].vocabulary
    text = "".join(generate_prose(3, 2000).split())
    consumed = []

    def stream_characters():
        for character in text:
            consumed.append(character)
            yield character

    commits = [
        (len(consumed), ids) for ids in stream_ids(vocabulary, stream_characters())
    ]
    committed_offsets = accumulate(
        sum(len(vocabulary.texts[piece]) for piece in ids) for _, ids in commits
    )
    assert (
        max(
            read_offset - committed_offset
            for (read_offset, _), committed_offset in zip(
                commits[1:], committed_offsets
            )
        )
        < 4 * vocabulary.longest
    )
    assert list(chain(*(ids for _, ids in commits))) == list(
        chain(*stream_ids(vocabulary, [text]))
    )


def test_edge_case_rows_round_trip_with_extra_columns(spark, model_file):
    texts = [*EDGE_CASE_TEXTS, None, generate_prose(1, 200_000)]
    rows = [
        (doc, text, "mine")
        for doc, text in [*enumerate(texts), (None, "a"), (None, "a")]
    ]
    documents = spark.createDataFrame(
        [(*row, 1) for row in rows], f"{DOCUMENT_SCHEMA}, note string, token_ids int"
    )
    encoded = encode_texts(documents, model_file)
    assert encoded.dtypes == [
        ("doc_id", "bigint"),
        ("note", "string"),
        ("token_ids", "array<int>"),
    ]
    decoded = decode_ids(encoded, model_file).select("doc_id", "text", "note")
    assert Counter(map(tuple, decoded.collect())) == Counter(rows)
    assert decode_ids(
        encode_texts(documents.limit(0), model_file), model_file
    ).isEmpty()


def test_decodes_edge_case_ids_and_flags_lossy_encoding(spark, model_file):
    ids = spark.createDataFrame(
        [([1, 264, 2],), ([None, -1, 10**6],), ([258],), ([],)], "token_ids array<int>"
    )
    assert [row.text for row in decode_ids(ids, model_file).collect()] == [
        "a",
        "⁇  ⁇  ⁇ ",
        "\ufffd",
        "",
    ]
    encoded = encode_texts(
        spark.createDataFrame([(1, "a▁b"), (2, None)], DOCUMENT_SCHEMA),
        model_file,
        verify=True,
    )
    assert [row.round_trip for row in encoded.collect()] == [False, True]


def test_matches_sentencepiece_on_sample(spark, small_sample, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    rows = pq.read_table(f"{small_sample}/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], (ids := reference.encode(row["text"])), True, len(ids))
        for row in rows
    ]
    assert sorted(
        map(tuple, encoded_documents(spark, small_sample).collect())
    ) == sorted(expected)
