"""Queries that run each corpus operator on a full table with production settings. Each takes (spark, sf_dir)."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from swipewatch.llm.chat import render_per_participant
from swipewatch.llm.packing.sequences import pack
from swipewatch.llm.packing.tokens import tokenize_and_chunk
from swipewatch.llm.pieces.codec import encode_texts
from swipewatch.llm.pii.extraction import DISCOVERED_KIND, detect_pii
from swipewatch.llm.pii.formats import PII_FORMATS
from swipewatch.llm.quality.cotraining import classify_quality
from swipewatch.llm.quality.rules import classify_by_rules
from swipewatch.llm.quality.signals import with_text_signals
from swipewatch.llm.repeats.passages import remove_repeats
from swipewatch.llm.search.top_k import quantize, top_k_by_inner_product
from swipewatch.llm.simhash.duplicates import near_duplicate_groups
from swipewatch.llm.urls import ALLOW, BLOCK, apply_url_rules
from swipewatch.session import create_small_dataframe
from swipewatch.sources import files
from swipewatch.sources.topics import MIN_TASK_BYTES, SPLITTABLE_BYTES

QUANTIZATION_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# Crawl policy rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the corpus directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read ``documents``. A small table with few files is repartitioned to parallelize the slow text processing."""
    documents = read_table(spark, sf_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = files.folder_bytes(spark, f"{sf_dir}/documents.parquet")
    num_partitions = min(parallelism, size_bytes // MIN_TASK_BYTES)
    needs_repartition = (
        size_bytes < parallelism * SPLITTABLE_BYTES
        and len(documents.inputFiles()) < num_partitions
    )
    return documents.repartition(num_partitions) if needs_repartition else documents


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding by quantized inner product, excluding self-matches."""
    embeddings_df = read_table(spark, sf_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(col("embedding"), QUANTIZATION_SCALE).alias("vector")
    )
    return top_k_by_inner_product(
        vectors_df,
        vectors_df.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id among its near duplicates."""
    groups_df = near_duplicate_groups(read_documents(spark, sf_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def rotated_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render every conversation as training text from each participant's perspective, with loss masks."""
    return render_per_participant(read_table(spark, sf_dir, "conversations"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's crawl policy verdict (allow or block) and the matching rule. Unmatched pages are allowed."""
    rules_df = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def rule_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text signals, the rules that flag it and its weighted-vote classification."""
    classified_df = classify_by_rules(
        with_text_signals(read_documents(spark, sf_dir).select("doc_id", "text")).drop(
            "text"
        )
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return classified_df.select(
        *leading_columns, *classified_df.drop(*leading_columns).columns
    )


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte passages seen in earlier documents; return per-document removal counts and a hash of the rest."""
    deduped_df = remove_repeats(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    kept_bytes = coalesce("kept_bytes", lit(b""))
    num_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduped_df.select(
        "doc_id",
        (octet_length(kept_bytes) + num_removed).alias("n_bytes"),
        num_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2(kept_bytes, 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack document chunks into as few 4096-token sequences as can be found, and return each chunk's position."""
    documents = read_documents(spark, sf_dir)
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack(
        tokenize_and_chunk(
            documents, tokenizer, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID, with_ids=False
        ),
        SEQUENCE_LENGTH,
    )


def encoded_documents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    documents = read_documents(spark, sf_dir).select("doc_id", "text")
    encoded_df = encode_texts(
        documents, tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir), verify=True
    )
    return encoded_df.withColumn(
        "n_tokens", coalesce(array_size("token_ids"), lit(0)).cast("long")
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, their counts by kind and a hash of the format-matched spans."""
    pii_df = detect_pii(read_documents(spark, sf_dir).select("doc_id", "text"))

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("pii_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *(count_spans(fmt.kind) for fmt in PII_FORMATS),
        sha2(
            serialize_spans(
                F.filter("pii_spans", lambda span: span.kind != DISCOVERED_KIND)
            ),
            256,
        ).alias("base_sha256"),
        serialize_spans("pii_spans").alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def classified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Co-train a classifier on the ``labels`` table and return each document's quality scores and ``kept`` flag."""
    return classify_quality(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
