"""Tests for repeated passage detection and removal against brute-force reference implementations."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from swipewatch.llm.queries import repeated_passage_report
from swipewatch.llm.repeats.passages import remove_repeats, find_repeat_groups
from swipewatch.llm.repeats.suffix_array import DIVERSE, Segment, find_maximal_repeats
from tests.llm.corpora import DOCUMENT_SCHEMA, physical_plan, generate_prose


def removal_by_brute_force(rows, length):
    texts = [
        (float("inf") if doc is None else doc, (text or "").encode())
        for doc, text in rows
    ]
    first_doc_by_window = {}
    for doc, text in sorted(texts):
        for offset in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[offset : offset + length], doc)
    for (doc_id, original), (doc, text) in zip(rows, texts):
        spans = []
        for offset in range(len(text) - length + 1):
            if first_doc_by_window[text[offset : offset + length]] < doc:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= offset else offset,
                        offset + length,
                    )
                )
        boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
        kept_bytes = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        yield doc_id, None if original is None else kept_bytes, tuple(spans)


def repeats_by_brute_force(rows, length):
    occurrences_by_passage = defaultdict(list)
    for doc, text in rows:
        for start in range(len(text)):
            for end in range(start + length, len(text) + 1):
                occurrences_by_passage[text[start:end]].append(
                    (
                        doc,
                        start,
                        text[start - 1] if start else doc,
                        text[end : end + 1] or doc,
                    )
                )
    return {
        (len(passage), frozenset(occurrence[:2] for occurrence in occurrences))
        for passage, occurrences in occurrences_by_passage.items()
        if all(
            len({occurrence[field] for occurrence in occurrences}) > 1
            for field in (0, 2, 3)
        )
    }


def run_removal(spark, rows, length=50, **options):
    result_rows = remove_repeats(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), length, **options
    ).collect()
    return Counter(
        (row.doc_id, row.kept_bytes, tuple(map(tuple, row.removed_spans)))
        for row in result_rows
    )


def edge_case_corpus():
    rng = random.Random(1)
    passage = generate_prose(1, 40)
    original = generate_prose(2, 150)
    texts = [
        f"{generate_prose(seed, 30)} {passage} {generate_prose(-seed - 500, 20)}"
        for seed in range(10, 50)
    ]
    for _ in range(30):
        offset = rng.randrange(len(original))
        texts += [
            original,
            original[:offset] + "ß" + original[offset + 3 :],
            original[offset:],
            original[:offset],
        ]
    long_text = generate_prose(3, 30_000)
    texts += [
        None,
        "",
        "x" * 49,
        "x" * 50,
        "x" * 500,
        "ab" * 300,
        "ba" * 40,
        "\0" * 70,
        "\0" * 60,
        long_text,
        long_text[900:],
    ]
    rng.shuffle(texts)
    duplicate_text = generate_prose(4, 30)
    return [
        *enumerate(texts),
        (-1, duplicate_text),
        (-1, duplicate_text),
        (None, duplicate_text),
        (None, generate_prose(5, 30)),
        (None, generate_prose(5, 30)),
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"crowd": 5, "block_bytes": 20_000}],
    ids=["plain", "hot groups divided"],
)
def test_removal_matches_brute_force(spark, options):
    rows = edge_case_corpus()
    assert run_removal(spark, rows, **options) == Counter(
        removal_by_brute_force(rows, 50)
    )


@pytest.mark.parametrize("length, crowd", [(2, 1000), (9, 4), (14, 30)])
def test_removal_matches_brute_force_on_binary_alphabet(spark, length, crowd):
    rng = random.Random(length)
    rows = [
        (doc, "".join(rng.choices("ab", k=rng.randrange(90)))) for doc in range(120)
    ]
    assert run_removal(spark, rows, length, crowd=crowd, block_bytes=1500) == Counter(
        removal_by_brute_force(rows, length)
    )


def test_groups_match_maximal_repeats_with_all_occurrences(spark):
    rng = random.Random(7)
    parts = ["".join(rng.choices("abc", k=rng.randrange(4, 25))) for _ in range(8)]
    rows = [(doc, "".join(rng.choices(parts, k=4))) for doc in range(25)]
    groups = defaultdict(list)
    for row in find_repeat_groups(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), 12, block_bytes=600
    ).collect():
        groups[row.repeat_id, row.length, row.first_doc_id, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    assert {
        (key[1], frozenset(occurrences)) for key, occurrences in groups.items()
    } == repeats_by_brute_force(rows, 12)
    assert all(
        key[2:] == (min(occurrences)[0], len(occurrences))
        for key, occurrences in groups.items()
    )


def test_scan_reports_nested_intervals_and_skips_left_extendable_repeats():
    texts = [b"xabcdq", b"yabcdr", b"zabcs"]
    segments = [
        Segment(text, len(text) - 1, DIVERSE, doc, doc, 1)
        for doc, text in enumerate(texts)
    ]
    assert {
        repeat.text: repeat.occurrences for repeat in find_maximal_repeats(segments, 2)
    } == {b"abcd": 2, b"abc": 3}


def test_whole_characters_preserves_valid_utf8_and_extra_columns(spark):
    shared = "q" * 60
    rows = [(1, f"é{shared}é", "a", 1, 1), (2, f"oũ{shared}èo", "b", 2, 2)]
    documents = spark.createDataFrame(
        rows, f"{DOCUMENT_SCHEMA}, block string, `a.b` int, kept_bytes int"
    )
    deduplicated = remove_repeats(documents, whole_characters=True)
    assert deduplicated.columns == [
        "doc_id",
        "block",
        "a.b",
        "kept_bytes",
        "removed_spans",
    ]
    assert sorted(row[:4] for row in deduplicated.collect()) == [
        (1, "a", 1, rows[0][1].encode()),
        (2, "b", 2, b"oo"),
    ]


def test_passes_through_columns_of_any_type(spark):
    extra_columns = [
        "timestamp'2025-01-01 12:00' AS seen",
        "array(1) AS tags",
        "map('a', struct(1.5)) AS meta",
    ]
    documents = spark.createDataFrame([(1, "a")], DOCUMENT_SCHEMA).selectExpr(
        "*", *extra_columns
    )
    assert remove_repeats(documents).first()[:4] == documents.drop("text").first()


def test_removal_handles_skew_from_null_ids(spark, as_if_huge):
    rows = [
        (1, generate_prose(1, 30)),
        *[
            (None, generate_prose(1, 30) + " more"),
            (None, None),
            (None, generate_prose(2, 30)),
        ]
        * 20,
    ]
    assert run_removal(spark, rows, block_bytes=2000) == Counter(
        removal_by_brute_force(rows, 50)
    )


def test_texts_and_segments_are_each_shuffled_once(spark):
    deduplicated = remove_repeats(
        spark.createDataFrame(
            [(doc, generate_prose(1, 30)) for doc in range(3)], DOCUMENT_SCHEMA
        ),
        crowd=1,
    )
    deduplicated.collect()
    assert (
        physical_plan(deduplicated).split("Initial Plan")[0].count("ReusedExchange")
        == 3
    )


def test_empty_input_returns_empty_result(spark):
    assert not run_removal(spark, [])


def test_report_matches_brute_force_on_sample(spark, small_sample):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_sample}/documents.parquet").to_pylist()
    }
    expected = [
        (
            doc,
            (size := len(texts[doc].encode())),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, kept_bytes, spans in removal_by_brute_force(list(texts.items()), 50)
    ]
    assert sorted(
        map(tuple, repeated_passage_report(spark, small_sample).collect())
    ) == sorted(expected)
