"""Tests that rows with unique keys bypass the shuffle, regardless of how many other rows require it."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from swipewatch.operators import sieve
from swipewatch.operators.picks import last_per_key
from swipewatch.sources.tables import KeyedTable
from tests.support import assert_same_rows, physical_plan


@pytest.mark.parametrize("words", [1, 10, sieve.MAX_WORDS])
def test_deduplication_is_correct_with_saturated_filter(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = spark.range(1200).select("id", nullif(col("id") % 1000, lit(7)).alias("key"))
    assert_same_rows(
        sieve.deduplicate_keep_last(df, ["key"], ["id"]),
        last_per_key(df, ["key"], ["id"]).toArrow(),
    )


def test_unchanged_rows_bypass_shuffle_after_large_upsert(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(5_000_000).withColumn("turn", lit(0)))
    table.upsert(spark.range(2_100_000).withColumn("turn", lit(1)))
    assert "BroadcastHashJoin LeftAnti" in physical_plan(table.read())
    assert dict(table.read().groupBy("turn").count().collect()) == {
        0: 2_900_000,
        1: 2_100_000,
    }
