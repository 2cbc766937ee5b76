"""Test sequence packing against exhaustive search, per-item best-fit decreasing and direct tokenizer output."""

import random
import struct
import zlib
from collections import Counter
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from swipewatch.llm.packing.bins import (
    PackingPattern,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from swipewatch.llm.packing.sequences import assemble_sequences, pack
from swipewatch.llm.packing.tokens import CachedWordEncoder, tokenize_and_chunk
from swipewatch.llm.queries import packed_pieces, tokenizer_path
from swipewatch.llm.tasks import id_bytes
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_prose


def optimal_bin_count(counts, capacity):
    items = sorted(Counter(counts).elements(), reverse=True)

    @cache
    def search(index, free_space):
        if index == len(items):
            return len(free_space)
        options = [
            (*free_space[:n], free - items[index], *free_space[n + 1 :])
            for n, free in enumerate((*free_space, capacity))
        ]
        return min(
            search(index + 1, tuple(sorted(option)))
            for option in options
            if min(option) >= 0
        )

    return search(0, ())


def bin_loads(patterns):
    return sorted(
        sum(length * count for length, count in runs)
        for runs, num_bins in patterns
        for _ in range(num_bins)
    )


def reference_chunks(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def assert_tightly_packed(packed_rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) <= capacity
        and len(sequence_lengths) <= 1.01 * sequence_lengths.total() / capacity + 1
    )


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, pattern_sizes = random.Random(0), set()
    for _ in range(400):
        counts = Counter(
            rng.randint(rng.choice([2, 6]), 19) for _ in range(rng.randint(1, 9))
        )
        fixed_patterns, remaining = reduce_by_dominance(counts, 30)
        assert len(bin_loads(fixed_patterns)) + optimal_bin_count(
            remaining, 30
        ) == optimal_bin_count(counts, 30)
        pattern_sizes |= {
            sum(count for _, count in pattern.runs) for pattern in fixed_patterns
        }
    assert pattern_sizes == {1, 2, 3}


def test_dominance_reduction_processes_equal_length_chunks_in_bulk():
    fixed_patterns, remaining = reduce_by_dominance({70: 10**12, 30: 10**12, 5: 9}, 100)
    assert (fixed_patterns, remaining) == (
        [PackingPattern(((70, 1), (30, 1)), 10**12)],
        {5: 9},
    )
    assert (
        sum(pattern.bins for pattern in plan_bins({70: 10**12, 30: 10**12, 5: 9}, 100))
        == 10**12 + 1
    )


@pytest.mark.parametrize("seed", range(10))
def test_histogram_best_fit_matches_per_item_best_fit(seed):
    items = random.Random(seed).choices(range(1, 30 + 3 * seed), k=400)
    bins = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in bins if load + item <= 64), default=0)
        if best_load:
            bins.remove(best_load)
        bins.append(best_load + item)
    assert bin_loads(best_fit_decreasing(Counter(items), 64)) == sorted(bins)


def test_chunks_packs_and_assembles_edge_case_documents(
    spark, tokenizer_file, as_if_huge
):
    texts = [
        None,
        "",
        " \n",
        "a " * 31,
        "a " * 32,
        "It's ΣΑΣ e\u0301 \u0301\u00a0x\x1cy <|endoftext|>",
        generate_prose(0, 3000),
    ]
    rows = [
        *enumerate(texts + [generate_prose(seed, seed % 9) for seed in range(150)]),
        (None, "a"),
        (3, texts[3]),
    ]
    chunks = tokenize_and_chunk(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumn("length", lit(0)),
        tokenizer_file,
        32,
        1,
    )
    result = pack(chunks.withColumns({"rank": lit("mine"), "offset": lit(-1)}), 32)
    packed_rows = result.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        reference_chunks(rows, tokenizer_file, 32)
    )
    assert {row.rank for row in packed_rows} == {"mine"}
    assert_tightly_packed(packed_rows, 32)
    sequences = {
        row.sequence_id: row.token_ids for row in assemble_sequences(result).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length]
        == row.token_ids
        for row in packed_rows
    )


def test_cached_word_encoder_matches_tokenizer(tokenizer_file):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encode = CachedWordEncoder(tokenizer)
    characters = [*map(chr, range(0x310)), *"  \n.,!'sa" * 60, "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choices(characters, k=rng.randrange(20)))
        assert encode(text.encode()) == id_bytes(
            tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    rows = [(1, generate_prose(1, 40) + "  \n x")]
    path = tokenizer_path("byte_bpe_50k.json")
    chunks = tokenize_and_chunk(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), path, 50, 1, with_ids=False
    )
    assert list(map(tuple, chunks.collect())) == list(reference_chunks(rows, path, 50))


def test_sample_chunks_match_reference_and_pack_tightly(
    spark, small_sample, tokenizer_file
):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_sample}/documents.parquet").to_pylist()
    ]
    packed_rows = packed_pieces(spark, small_sample).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        reference_chunks(rows, tokenizer_file, 4096)
    )
    assert_tightly_packed(packed_rows, 4096)


def test_pack_handles_empty_input_and_rejects_oversized_chunks(spark, tokenizer_file):
    assert pack(
        tokenize_and_chunk(
            spark.createDataFrame([], DOCUMENT_SCHEMA), tokenizer_file, 8, 1
        ),
        8,
    ).isEmpty()
    with pytest.raises(ValueError, match="length from 1 to 4"):
        pack(
            tokenize_and_chunk(
                spark.createDataFrame([(1, "a " * 9)], DOCUMENT_SCHEMA),
                tokenizer_file,
                8,
                1,
            ),
            4,
        )
