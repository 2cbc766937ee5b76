"""Test PII detection and redaction against reference regexes. All addresses, numbers and handles are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq

from swipewatch.llm.pii.bootstrap import BootstrapConfig
from swipewatch.llm.pii.extraction import detect_pii, learn_context_patterns, redact_pii
from swipewatch.llm.queries import personal_data_report
from tests.llm.corpora import DOCUMENT_SCHEMA, generate_prose, uses_python_workers


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_digits = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def bootstrap_corpus():
    texts = [
        f"{generate_prose(n, 9)} Reach me at user{n}@example.com today"
        for n in range(12)
    ]
    texts += [f"reach me at HANDLE-{n}00. My alias is HANDLE-{n}00" for n in range(5)]
    texts += [
        "My alias is zed_9981.",
        "Somebody saw zed_9981 yesterday",
        "It costs 1234567 coins",
        generate_prose(1, 50),
    ]
    return list(
        enumerate(
            texts + ["copy from one@example.com on"] * 30 + ["copy from RELEASE-42 on"]
        )
    )


def test_detected_spans_match_reference_regexes(spark):
    rng = random.Random(2)
    parts = [
        *"a@.-+ (0)_\n",
        "1",
        "25",
        "256",
        "é\U0001f600",
        "x@y.z",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+4930123456",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "0" * 30 + "1.2.3.4.5",
        *("".join(rng.choices(parts, k=12)) for _ in range(500)),
    ]
    rows = [
        (doc_id, text, "mine", 1)
        for doc_id, text in [*enumerate(texts), (None, "x@y.z"), (2, texts[2])]
    ]
    documents = spark.createDataFrame(
        rows, f"{DOCUMENT_SCHEMA}, text_hash string, pii_spans int"
    )
    actual = detect_pii(documents, BootstrapConfig(min_support=1000))
    assert actual.columns == [
        "doc_id",
        "text",
        "text_hash",
        "pii_spans",
    ] and not uses_python_workers(actual)
    expected = Counter((*row[:3], *reference_spans(row[1])) for row in rows)
    assert (
        Counter((*row[:3], *map(tuple, row.pii_spans)) for row in actual.collect())
        == expected
    )


def test_bootstrapping_learns_patterns_and_values_iteratively(spark):
    documents = spark.createDataFrame(bootstrap_corpus(), DOCUMENT_SCHEMA)
    handles = {f"HANDLE-{n}00" for n in range(5)}
    assert {
        row.value
        for row in learn_context_patterns(
            documents, BootstrapConfig(rounds=1)
        ).values.collect()
    } == handles
    learned = learn_context_patterns(documents, BootstrapConfig(min_confidence=0.5))
    assert {row.value for row in learned.values.collect()} == handles | {"zed_9981"}
    assert {"me at _", "alias is _"} <= {
        row.pattern for row in learned.patterns.collect()
    }


def test_learned_values_are_redacted_everywhere_and_duplicates_add_no_support(
    spark, as_if_huge
):
    rows = bootstrap_corpus()
    texts = dict(
        redact_pii(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA),
            BootstrapConfig(min_confidence=0.5),
        ).collect()
    )
    assert texts[0].endswith("Reach me at [EMAIL] today")
    assert texts[12] == "reach me at [IDENTIFIER]. My alias is [IDENTIFIER]"
    assert texts[18] == "Somebody saw [IDENTIFIER] yesterday"
    assert all(texts[doc_id] == rows[doc_id][1] for doc_id in (19, 20, 51))


def test_redaction_handles_overlapping_spans_unicode_and_long_texts(spark):
    adversarial_text = " ".join(
        ["1" * 200_000, "a" * 200_000 + "@", "1-" * 100_000, "+1" + "(" * 100_000]
    )
    cases = {
        None: None,
        "": "",
        "\ufeff\U0001f600 10.0.0.1\ufeff+49 30 123456": "\ufeff\U0001f600 [IP]\ufeff[PHONE]",
        "to root@10.0.0.1, 4111-1111-1111-1111!": "to [EMAIL], [CARD]!",
        "é x@y.z " * 5000: "é [EMAIL] " * 5000,
        f"{adversarial_text} x@y{'.z' * 100_000}": f"{adversarial_text} [EMAIL]",
    }
    documents = spark.createDataFrame(
        [(*row, 1) for row in enumerate(cases)], f"{DOCUMENT_SCHEMA}, pii_spans int"
    )
    assert sorted(redact_pii(documents).collect()) == [
        (*row, 1) for row in enumerate(cases.values())
    ]


def test_sample_report_matches_reference(spark, sample):
    report = {row.doc_id: row for row in personal_data_report(spark, sample).collect()}
    for row in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == pii_type for span in spans) for pii_type in REFERENCE_FORMATS
        )
        assert report[row["doc_id"]][1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert report[row["doc_id"]].spans.startswith(serialized_spans)


def test_empty_input_returns_empty_result(spark):
    assert redact_pii(spark.createDataFrame([], DOCUMENT_SCHEMA)).isEmpty()
