"""Tests that time windows match a brute-force reference, whether or not a key is split across tasks."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, timestamp_micros

from swipewatch.functions.clock import DAY, MINUTE
from swipewatch.operators.skew import SPLIT_ROWS_SETTING
from swipewatch.operators.spread_windows import with_time_windows
from swipewatch.operators.time_windows import TimeWindow
from swipewatch.session import create_small_dataframe
from tests.support import assert_same_rows, at, physical_plan, settings

EVENT_SCHEMA = "owner string, transaction_id string, timestamp timestamp, value bigint, shop string"
WINDOW_CONFIGS = {
    "trailing_week": {"back": 7 * DAY},
    "trailing_minutes": {"back": 10 * MINUTE},
    "both_sides": {"back": DAY, "ahead": 2 * DAY},
    "all_so_far": {"back": None},
    "all_before": {"back": None, "strict": True},
}


def _generate_events() -> list[tuple]:
    """Generate events with ties, exact window-length gaps, pre-1970 times, a null key and a single-timestamp burst."""
    rng = random.Random(3)

    def generate_timestamp():
        seconds = rng.choice(
            [0, 1e-6, 600, 600.000001, 1200, 86399.999999, rng.randrange(86400)]
        )
        return at(
            days=rng.choice([-20100, -20093, 0, 1, 2, 7, 8, 14, 15, 40]),
            seconds=seconds,
        )

    timestamps = [generate_timestamp() for _ in range(400)] + [
        at(days=7, seconds=600)
    ] * 80
    owners = ["busy"] * 4 + [None] * 2 + [f"rare{i}" for i in range(3)]
    shops = ["a", "b", "c", "", None]
    return [
        (
            rng.choice(owners),
            f"t{i}",
            timestamp,
            rng.choice([None, rng.randint(-99, 999)]),
            rng.choice(shops),
        )
        for i, timestamp in enumerate(timestamps)
    ] + [("single", "only", at(), None, None)]


def _compute_expected_windows(
    events: list[tuple], back: int | None, ahead: int = 0, strict: bool = False
) -> list[dict]:
    def is_in_window(offset: int) -> bool:
        return (back is None or offset >= strict - back) and offset <= ahead - strict

    results = []
    for owner, transaction_id, timestamp, _, _ in events:
        window_rows = [
            row
            for row in events
            if row[0] == owner
            and is_in_window((row[2] - timestamp) // timedelta(microseconds=1))
        ]
        values = [row[3] for row in window_rows if row[3] is not None]
        result = {
            "transaction_id": transaction_id,
            "rows": len(window_rows),
            "total": sum(values),
        }
        result["highest"] = max(values, default=None)
        results.append(
            result
            | ({"shops": len({row[4] for row in window_rows} - {None})} if back else {})
        )
    return results


@pytest.mark.parametrize("piece_rows", ["100000", "15"], ids=["whole", "spread"])
@pytest.mark.parametrize("shape", WINDOW_CONFIGS.values(), ids=WINDOW_CONFIGS)
def test_windows_match_brute_force(spark, shape, piece_rows):
    events, value = _generate_events(), col("value")
    window = TimeWindow(
        **shape,
        sums={"rows": lit(1), "total": value},
        maxima={"highest": value},
        distinct={"shops": "shop"} if shape["back"] else {},
    )
    with settings(spark, {SPLIT_ROWS_SETTING: piece_rows}):
        actual_df = with_time_windows(
            create_small_dataframe(spark, events, EVENT_SCHEMA), ["owner"], [window]
        )
    assert_same_rows(
        actual_df.drop("owner", "timestamp", "value", "shop"),
        _compute_expected_windows(events, **shape),
    )


def test_short_window_partitions_steady_hot_key_by_time_range(spark):
    timestamp_col = timestamp_micros(col("id") * MINUTE).alias("timestamp")
    df = spark.range(20_000).select(
        lit("busy").alias("owner"), col("id").alias("transaction_id"), timestamp_col
    )
    with settings(spark, {SPLIT_ROWS_SETTING: "1000"}):
        actual_df = with_time_windows(
            df, ["owner"], [TimeWindow(10 * MINUTE, sums={"rows": lit(1)})]
        )
    window_specs = re.findall(
        r"windowspecdefinition\((.*?) ASC", physical_plan(actual_df)
    )
    assert window_specs and all("_stretch" in spec for spec in window_specs)
    assert (
        actual_df.count() == 20_000
        and actual_df.filter("rows != least(transaction_id + 1, 11)").isEmpty()
    )


def test_distinct_counts_require_bounded_window():
    with pytest.raises(ValueError, match="limited length"):
        TimeWindow(back=None, distinct={"shops": "shop"})
