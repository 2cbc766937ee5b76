"""Test text signals against a pure Python reference and the label model against votes of known accuracy."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from swipewatch.llm.quality.rules import (
    LabellingRule,
    fit_label_model,
    classify_by_rules,
)
from swipewatch.llm.quality.signals import with_text_signals
from swipewatch.llm.queries import rule_quality_report
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    generate_junk,
    generate_prose,
    uses_python_workers,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_edge_case_signals_match_reference_and_other_columns_are_preserved(spark):
    texts = [
        None,
        "",
        " \n\n ",
        "a",
        "a b",
        "a a a",
        "a a a a",
        "x\ny\n \n \nx\nx \nx",
        "\U0001f600\u00a0<é>\v\x1c|",
    ]
    texts += [
        "a b c " * 40_000,
        generate_prose(1, 60_000),
        "ab c d a bc d",
        generate_prose(2, 25) + " " + generate_prose(2, 25),
        generate_prose(3, 50),
    ]
    rows = [
        (doc_id, text, "mine", -1)
        for doc_id, text in [*enumerate(texts), (None, "a"), (3, "a")]
    ]
    signals = with_text_signals(
        spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, words string, kept int")
    )
    classified = (
        classify_by_rules(signals)
        .select("doc_id", "words", *BASE_COLUMNS, "kept")
        .collect()
    )
    expected = Counter(
        (doc_id, "mine", *reference_counts(text or "")) for doc_id, text, *_ in rows
    )
    assert Counter(
        row[:-1] for row in classified
    ) == expected and not uses_python_workers(signals)
    assert sorted(row.doc_id for row in classified if row.kept) == [10, 13]


def test_sample_predictions_match_held_out_labels(spark, sample):
    classified = {
        row.doc_id: row for row in rule_quality_report(spark, sample).collect()
    }
    for row in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        assert tuple(
            classified[row["doc_id"]][name] for name in BASE_COLUMNS
        ) == reference_counts(row["text"])
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    labelled = [(row["quality"], classified[row["doc_id"]]) for row in labels]
    for quality in (0, 1):
        matches = [
            row.kept == bool(quality)
            for label, row in labelled
            if label == quality and not row.base_failed
        ]
        assert sum(matches) >= 0.95 * len(matches)


def test_label_model_recovers_rule_accuracies_without_ground_truth(spark):
    rng = random.Random(0)
    good_accuracies = (0.95, 0.9, 0.8, 0.97, 0.6)
    bad_accuracies = (0.9, 0.6, 0.85, 0.5, 0.6)

    def simulate_votes(is_good):
        true_label, accuracies = (
            (1, good_accuracies) if is_good else (-1, bad_accuracies)
        )
        return [
            (
                0
                if rng.random() < 0.3
                else true_label if rng.random() < accuracy else -true_label
            )
            for accuracy in accuracies
        ]

    votes = spark.createDataFrame(
        [simulate_votes(rng.random() < 0.7) for _ in range(20_000)], list("abcde")
    )
    model = fit_label_model(
        votes, [LabellingRule(name, f"{name} = 1", f"{name} = -1") for name in "abcde"]
    )
    assert (model.good_share, *model.on_good, *model.on_bad) == pytest.approx(
        (0.7, *good_accuracies, *bad_accuracies), abs=0.03
    )


def test_single_negative_vote_does_not_reject_document(spark):
    texts = [
        generate_prose(seed, 150) + "\nOk." * 30 * (seed % 10 == 0)
        for seed in range(200)
    ]
    documents = spark.createDataFrame(
        list(enumerate(texts + [generate_junk(seed, 150) for seed in range(60)])),
        DOCUMENT_SCHEMA,
    )
    classified = classify_by_rules(with_text_signals(documents)).collect()
    assert all(row.kept == (row.doc_id < 200) for row in classified)
    assert (
        sum(row.kept and "repeated_lines" in row.objections for row in classified) == 20
    )


def test_empty_input_returns_empty_result(spark):
    assert classify_by_rules(
        with_text_signals(spark.createDataFrame([], DOCUMENT_SCHEMA))
    ).isEmpty()
