"""Test each pipeline stage, from documents to packed sequences, using injected cases. All PII is synthetic."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from swipewatch.sources.scratch import materialize
from tests.llm.corpora import generate_junk, generate_prose

OUTPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept_bytes int, pii_spans int"


def write_corpus(spark, corpus_dir, texts, labels):
    rows = [(doc_id, text, "en", None, len(text or ""), 1, 2) for doc_id, text in texts]
    spark.createDataFrame(rows, OUTPUT_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


PASSAGE = generate_prose(900, 60)
CLEAN_DOCS = {doc_id: generate_prose(doc_id, 100 + doc_id) for doc_id in range(60)} | {
    60: generate_prose(60, 20_000),
    61: None,
    None: generate_prose(61, 90),
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[0],
    201: CLEAN_DOCS[60] + " Ost.",
    202: f"{generate_prose(202, 80)}\n{PASSAGE}",
    203: f"{generate_prose(203, 80)} {PASSAGE}",
    204: f"{generate_prose(204, 80)} Mail ann@example.com now.",
    205: CLEAN_DOCS[59][:300],
    206: "",
}


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    texts = [
        *CLEAN_DOCS.items(),
        *((doc_id, generate_junk(doc_id, 100)) for doc_id in range(100, 140)),
        *INJECTED_DOCS.items(),
        (1, CLEAN_DOCS[1]),
    ]
    labels = [
        (doc_id, int(doc_id < 100 or doc_id > 200))
        for doc_id in [*range(40), 61, 206, *range(100, 130)]
    ]
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts, labels)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        results.append(docs.collect())
    return results


def test_quality_filter_removes_only_low_quality_documents(stages):
    assert Counter(row.doc_id for row in stages[0]) == Counter(
        [*CLEAN_DOCS, *INJECTED_DOCS, 1]
    )


def test_deduplication_keeps_one_document_per_cluster(stages):
    assert Counter(row.doc_id for row in stages[1]) == Counter(
        [*CLEAN_DOCS, 202, 203, 204, 205]
    )


def test_removes_duplicate_passages_and_pii_and_preserves_clean_text(stages):
    deduplicated = CLEAN_DOCS | {
        202: INJECTED_DOCS[202],
        203: f"{generate_prose(203, 80)} ",
        204: INJECTED_DOCS[204],
    }
    assert {row.doc_id: row.text for row in stages[2]} == deduplicated
    assert {row.doc_id: row.text for row in stages[3]} == deduplicated | {
        204: f"{generate_prose(204, 80)} Mail [EMAIL] now."
    }
    assert all(row[4:] == (len(row.text or ""), 1, 2) for row in stages[2] + stages[3])


def test_packed_tokens_match_redacted_text(stages, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    packed = {}
    for row in sorted(stages[4], key=lambda row: row.piece):
        packed.setdefault(row.doc_id, []).extend(row.token_ids)
    assert packed == {
        row.doc_id: [*tokenizer.encode(row.text or "").ids, 1] for row in stages[3]
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
