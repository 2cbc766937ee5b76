"""Tests that hot keys are detected and split evenly without changing results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, when

from swipewatch.operators.joins import (
    BROADCAST_BYTES_SETTING,
    join_smaller,
    lookup_join,
    repeated_lookup,
)
from swipewatch.operators.ordered import OrderedGroups
from swipewatch.operators.pieces import (
    RANGE_ID,
    compute_range_boundaries,
    with_range_id,
)
from swipewatch.operators.skew import SPLIT_ROWS_SETTING, SALT, find_hot_keys
from swipewatch.session import create_small_dataframe
from swipewatch.sources.scratch import materialize
from tests.support import column_by_key, physical_plan, to_rows, settings

ROWS, PIECE_ROWS = 60_000, 2_000


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame where one key has a third of the rows, half of them with the same event time."""
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    event_time = when(col("id") % 2 == 0, 5).otherwise(col("id"))
    with settings(spark, {SPLIT_ROWS_SETTING: str(PIECE_ROWS)}):
        yield spark.range(ROWS).select(
            "id", key.alias("key"), event_time.alias("moment")
        )


def _get_max_group_size(df: DataFrame, *keys: str) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def test_detects_only_skewed_key_as_hot(lopsided):
    hot_keys = find_hot_keys(lopsided, ["key"])
    assert to_rows(lopsided.filter(hot_keys.is_hot()).select("key").distinct()) == [
        {"key": -1}
    ]
    assert sum(hot_keys.row_counts.values()) == pytest.approx(ROWS / 3, rel=0.15)


def test_salting_splits_hot_key_evenly(lopsided):
    assert (
        _get_max_group_size(
            find_hot_keys(lopsided, ["key"]).salted(lopsided), "key", SALT
        )
        < 1.2 * PIECE_ROWS
    )


def test_range_partitioning_splits_rows_with_same_event_time(lopsided):
    hot_keys = find_hot_keys(lopsided, ["key"])
    order_by = ["moment", "id"]
    ranged_df = with_range_id(
        lopsided,
        hot_keys,
        order_by,
        compute_range_boundaries(lopsided, hot_keys, order_by),
    )
    assert _get_max_group_size(ranged_df, "key", RANGE_ID) < 2 * PIECE_ROWS


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, lopsided, how):
    lookup_df = spark.range(-1, 500).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    salted_df = lookup_join(lopsided, lookup_df, ["key"], how)
    expected_df = lopsided.join(lookup_df, "key", how)
    assert salted_df.toArrow().sort_by("id").equals(expected_df.toArrow().sort_by("id"))


def test_repeated_lookups_shuffle_only_lookup_table(spark, lopsided):
    lookup_df = lopsided.groupBy("key").agg(F.max("id").alias("number"))
    with settings(
        spark,
        {BROADCAST_BYTES_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        with repeated_lookup(lopsided, "key") as join:
            joined_df = join(materialize(lookup_df))
            plan_above_cache = physical_plan(joined_df).partition("InMemoryTableScan")[
                0
            ]
            assert (
                "SortMergeJoin" in plan_above_cache
                and "Exchange" not in plan_above_cache
            )
            assert (
                joined_df.toArrow()
                .sort_by("id")
                .equals(lopsided.join(lookup_df, "key").toArrow().sort_by("id"))
            )


def test_repeated_lookups_stop_broadcasting_at_cumulative_size_limit(spark, lopsided):
    lookup_df = materialize(lopsided.groupBy("key").agg(F.max("id").alias("number")))
    with settings(spark, {BROADCAST_BYTES_SETTING: "150000"}), repeated_lookup(
        lopsided, "key"
    ) as join:
        joined_dfs = [join(lookup_df) for _ in range(4)]
        assert ["Broadcast" in physical_plan(df) for df in joined_dfs] == [
            True,
            True,
            False,
            False,
        ]
        assert (
            joined_dfs[0]
            .toArrow()
            .sort_by("id")
            .equals(joined_dfs[-1].toArrow().sort_by("id"))
        )


def test_broadcasts_only_tables_within_size_limit(spark, lopsided):
    wide_df = spark.range(10).select(
        col("id").alias("key"), repeat(lit("x"), 10_000).alias("text")
    )
    with settings(
        spark,
        {
            BROADCAST_BYTES_SETTING: "50000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert "Broadcast" in physical_plan(
            join_smaller(lopsided, wide_df.drop("text"), ["key"], "inner")
        )
        assert "Broadcast" not in physical_plan(
            join_smaller(lopsided, wide_df, ["key"], "inner")
        )


@pytest.mark.parametrize("piece_rows", ["100000", "10"], ids=["whole", "cut"])
@pytest.mark.parametrize("keys", [["key"], []], ids=["per_key", "overall"])
def test_ordered_groups_match_python_reference(spark, keys, piece_rows):
    rng = random.Random(5)
    rows = [
        (
            rng.choice("aaab") if n % 4 else None,
            n,
            rng.choice([None, rng.randint(-9, n)]),
        )
        for n in range(200)
    ]
    expected = defaultdict(dict)
    values_by_key = defaultdict(list)
    for key, number, value in rows:
        values = values_by_key[key if keys else None]
        expected["before"][number] = values[-1] if values else None
        values.append(value)
        non_null_values = [value for value in values if value is not None]
        expected["place"][number], expected["total"][number] = len(values), sum(
            non_null_values
        )
        expected["highest"][number] = max(non_null_values, default=None)

    unordered_df = create_small_dataframe(
        spark, rng.sample(rows, len(rows)), "key string, number int, value int"
    )
    with settings(spark, {SPLIT_ROWS_SETTING: piece_rows}):
        groups = OrderedGroups(unordered_df, keys, ["number"])
    actual = {
        "before": groups.with_previous({"before": "value"}),
        "place": groups.with_row_number("place"),
        "total": groups.with_running_sum("total", col("value")),
        "highest": groups.with_running_max("highest", col("value")),
    }
    assert {
        name: column_by_key(df, name, by="number") for name, df in actual.items()
    } == expected
