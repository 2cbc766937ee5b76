"""Generators and helpers for small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa

from swipewatch.specifications import load_specification

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ka lo mi ren tu sa vor ne dil é ing ost".split()
COMMON_WORDS = "the of and to a in is that it for".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences that mix pseudo-words with common English words."""
    rng, sentences = random.Random(seed), []
    for start in range(0, num_words, 12):
        sentence = [
            (
                rng.choice(COMMON_WORDS)
                if rng.random() < 0.35
                else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
            )
            for _ in range(min(12, num_words - start))
        ]
        sentences.append(" ".join(sentence).capitalize() + "." + rng.choice("   \n"))
    return "".join(sentences).strip()


def generate_junk(seed: int, num_words: int) -> str:
    """Generate low-quality text. The seed selects symbol noise, all caps, a navigation menu or one repeated word."""
    words = generate_prose(seed, num_words).split()
    return (
        " ".join(word + "#*$%&"[i % 5] * 3 for i, word in enumerate(words)),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join([max(words, key=len)] * num_words),
    )[seed % 4]


def run_specification(name: str, corpus_dir: str, table: str) -> pa.Table:
    """Run a SQL specification in DuckDB against one table in a corpus directory."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(load_specification(name)))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df) -> bool:
    return any(
        keyword in physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
