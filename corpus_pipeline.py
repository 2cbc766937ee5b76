"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), processes the full output of the previous stage, and is materialized as Parquet
before the next one starts. All stages except the last preserve their input columns.

Edge cases are documented on each stage's operator. In short: null text is treated as empty, text is never truncated,
null ids sort last, and duplicate rows are retained until the second stage deduplicates them. Extra columns pass through
regardless of name, ``n_chars`` is updated when the text changes, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, octet_length, size

from swipewatch.llm.frames import AliasedFrame
from swipewatch.llm.packing.sequences import pack
from swipewatch.llm.packing.tokens import tokenize_and_chunk
from swipewatch.llm.pii.extraction import redact_pii
from swipewatch.llm.quality.cotraining import filter_high_quality_documents
from swipewatch.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    SEQUENCE_LENGTH,
    read_documents,
    read_table,
    tokenizer_path,
)
from swipewatch.llm.repeats.passages import remove_repeats
from swipewatch.llm.simhash.duplicates import drop_near_duplicates
from swipewatch.sources.scratch import materialize

# Earlier stages fill the executor heaps, leaving less memory for the final stage's workers.
WORD_CACHE_SIZE = 170_000


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier co-trained on the ``labels`` table."""
    return filter_high_quality_documents(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by word-trigram SimHash (Hamming distance <= 2) and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that also appear in a document with a smaller id.

    Documents left empty are dropped. Documents whose text was already null or empty pass through unchanged.
    """
    aliased = AliasedFrame(docs)
    input_df = aliased.rows.withColumnRenamed(aliased.alias("text"), "text").withColumn(
        "doc_id", aliased["doc_id"]
    )
    deduplicated = remove_repeats(input_df, whole_characters=True)
    retained = deduplicated.filter(
        (size("removed_spans") == 0) | (octet_length("kept_bytes") > 0)
    )
    return _update_char_counts(
        aliased.restore(
            retained.withColumn(aliased.alias("text"), col("kept_bytes").cast("string"))
        )
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders."""
    return _update_char_counts(redact_pii(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks, with their ``token_ids``, into 4096-token sequences."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER)
    chunks = tokenize_and_chunk(
        docs,
        tokenizer,
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT_ID,
        remembered_words=WORD_CACHE_SIZE,
    )
    return pack(chunks, SEQUENCE_LENGTH)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("pii_redaction", redact),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
