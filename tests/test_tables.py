"""Tests for output tables: upserts, idempotent writes, write failures, compaction and mirrors."""

import random
import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, md5, nullif, raise_error, when

from swipewatch.operators.joins import BROADCAST_BYTES_SETTING
from swipewatch.plans.features.store import feature_store_job
from swipewatch.session import create_small_dataframe, run_concurrently
from swipewatch.sources import tables
from swipewatch.sources.connectors import Connector, parquet_folder
from swipewatch.sources.inputs import read_input
from swipewatch.sources.manifest import IdempotencyKey
from swipewatch.sources.scratch import CHECKPOINT_SETTING, materialize, scratch_scope
from swipewatch.sources.tables import KeyedTable, Table
from swipewatch.sources.warehouse import Warehouse
from tests.support import physical_plan, to_rows, settings


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "table"), ["id"], newest_by=["version"])


def _read_row_set(table: Table, *columns: str) -> set[tuple]:
    rows = [tuple(row) for row in table.read().select(*columns).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_upsert_updates_only_provided_columns(spark, table):
    table.upsert(
        create_small_dataframe(
            spark,
            [(1, "a", "x"), (2, "b", "y"), (None, "c", "z")],
            "id int, l string, r string",
        )
    )
    table.upsert(
        create_small_dataframe(
            spark, [(1, None), (3, "new"), (None, "d")], "id int, l string"
        )
    )
    assert _read_row_set(table, "id", "l", "r") == {
        (1, None, "x"),
        (2, "b", "y"),
        (3, "new", None),
        (None, "d", "z"),
    }


def test_upsert_keeps_latest_version_regardless_of_write_order(spark, table):
    for rows in [(1, 5, "newest"), (2, 1, "old")], [(1, 4, "late"), (2, 2, "newest")]:
        table.upsert(
            create_small_dataframe(spark, rows, "id int, version int, text string")
        )
    assert _read_row_set(table, "id", "text") == {(1, "newest"), (2, "newest")}
    table.upsert(create_small_dataframe(spark, [(1, "by hand")], "id int, text string"))
    assert _read_row_set(table, "id", "text") == {(1, "by hand"), (2, "newest")}


def test_small_upsert_inserts_updates_and_deletes_in_large_table(spark, table):
    table.upsert(spark.range(20_000).withColumn("text", md5(col("id").cast("string"))))
    table.upsert(
        create_small_dataframe(
            spark, [(1, "new"), (-1, "new")], "id bigint, text string"
        ),
        remove=spark.range(5, 7),
    )
    assert table.read().count() == 19_999
    assert {
        row.id for row in table.read().filter("text = 'new' OR id IN (5, 6)").collect()
    } == {1, -1}
    assert [
        row.text
        for row in table.read_keys(lambda df: df.filter("id IN (1, 5)")).collect()
    ] == ["new"]


def test_read_avoids_shuffle_after_most_rows_are_updated(spark, table):
    df = spark.range(10_000, numPartitions=2).select(
        nullif("id", lit(0)).alias("id"), lit("old").alias("text")
    )
    table.upsert(df)
    table.upsert(
        df.filter("id % 3 > 0 OR id IS NULL").withColumn("text", lit("new")),
        remove=spark.range(3, 4),
    )
    expected = {(n, "new" if n % 3 else "old") for n in range(1, 10_000) if n != 3}
    with settings(spark, {BROADCAST_BYTES_SETTING: "10000"}):
        assert not re.search(
            r"^\(\d+\) Exchange", physical_plan(table.read()), re.MULTILINE
        )
        assert _read_row_set(table, "id", "text") == {(None, "new"), *expected}


def test_append_applies_each_idempotency_key_once(spark, tmp_path):
    for idempotency_key in (
        IdempotencyKey("a", 0),
        IdempotencyKey("a", 0),
        IdempotencyKey("b", 0),
        IdempotencyKey("a", 1),
        IdempotencyKey("a", 0),
    ):
        Table(spark, str(tmp_path)).append(spark.range(1), idempotency_key)
    assert Table(spark, str(tmp_path)).read().count() == 3


def test_failed_write_preserves_existing_data(spark, table):
    table.upsert(spark.range(3).withColumn("text", lit("before")))
    fails_on_last_row = when(col("id") < 99, "after").otherwise(
        raise_error("disk full")
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(spark.range(100).withColumn("text", fails_on_last_row))
    assert _read_row_set(table, "id", "text") == {
        (0, "before"),
        (1, "before"),
        (2, "before"),
    }
    assert len(table.unused_folders()) == 1


def test_compaction_preserves_data_and_limits_part_count(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table.upsert(spark.range(5_000).withColumn("turn", lit(-1)))
    expected = dict.fromkeys(range(5_000), -1)
    for i in range(7):
        updated_id, deleted_id = i % 3, i % 3 + 1 + i % 2
        updates_df = create_small_dataframe(
            spark, [(updated_id, i)], "id bigint, turn int"
        )
        table.upsert(updates_df, remove=spark.range(deleted_id, deleted_id + 1))
        expected[updated_id] = i
        expected.pop(deleted_id, None)
    assert _read_row_set(table, "id", "turn") == set(expected.items())
    assert len(list(Path(table.path).glob("part-*"))) - len(table.unused_folders()) <= 3
    table.compact()
    assert _read_row_set(table, "id", "turn") == set(expected.items())


def test_unset_column_accepts_older_version_after_compaction(spark, table):
    table.upsert(
        create_small_dataframe(
            spark, [(1, 9, "why")], "id int, version int, reason string"
        )
    )
    table.upsert(
        create_small_dataframe(
            spark, [(2, 1, "NEW")], "id int, version int, status string"
        )
    )
    table.compact()
    table.upsert(
        create_small_dataframe(
            spark, [(1, 5, "NEW")], "id int, version int, status string"
        )
    )
    assert _read_row_set(table, "id", "version", "reason", "status") == {
        (1, 9, "why", "NEW"),
        (2, 1, None, "NEW"),
    }


@pytest.mark.parametrize("seed", range(3))
def test_compaction_preserves_partial_updates_versioned_upserts_and_deletes(
    spark, tmp_path, monkeypatch, seed
):
    monkeypatch.setattr(tables, "MAX_PILE_UP", 100)
    rng = random.Random(seed)
    baseline, compacted = (
        KeyedTable(spark, str(tmp_path / name), ["id"], ["version"])
        for name in ("plain", "compacted")
    )
    for i in range(9):
        columns = rng.choice(
            [["version", "a"], ["version", "b"]] * 2 + [["a"], ["a", "b"]]
        )
        deleted_id, *ids = rng.sample(range(12), 7)
        rows = [(key, *(rng.choice([None, *range(5)]) for _ in columns)) for key in ids]
        updates_df = create_small_dataframe(
            spark, rows, ", ".join(f"{name} bigint" for name in ["id", *columns])
        ).coalesce(1)
        deletes_df = (
            spark.range(deleted_id, deleted_id + 1, numPartitions=1) if i % 2 else None
        )
        run_concurrently(
            spark,
            *(
                partial(table.upsert, updates_df, remove=deletes_df)
                for table in (baseline, compacted)
            ),
        )
        if i in (3, 5, 7):
            compacted.compact(start=(seed + i) % 3)
    assert _read_row_set(compacted, "*") == _read_row_set(baseline, "*")


def test_compaction_enables_partition_pruning_by_date(spark, tmp_path):
    table = Warehouse(spark, tmp_path).keyed("merchant_metrics")
    for day in 1, 2, 3:
        table.upsert(
            create_small_dataframe(
                spark,
                [("Mart", f"2025-01-0{day}", day)],
                "merchant string, date string, total int",
            )
        )
    table.compact()
    recent_df = table.read_keys(lambda df: df.filter("date = '2025-01-03'"))
    assert to_rows(recent_df) == [
        {"merchant": "Mart", "date": "2025-01-03", "total": 3}
    ]
    assert (
        "2025-01-03"
        in physical_plan(recent_df).partition("PartitionFilters")[2].splitlines()[0]
    )


def test_repeated_full_upserts_trigger_compaction(spark, table):
    for i in range(tables.MAX_PILE_UP + 1):
        table.upsert(spark.range(1000).withColumn("turn", lit(i)))
    assert len(table.unused_folders()) == tables.MAX_PILE_UP + 1
    assert _read_row_set(table, "id", "turn") == {
        (key, tables.MAX_PILE_UP) for key in range(1000)
    }


def test_concurrent_appends_do_not_lose_rows(spark, tmp_path, monkeypatch):
    def append_rows(start_id: int) -> None:
        target_table = Table(spark, str(tmp_path))
        for row_id in range(start_id, start_id + 5):
            target_table.append(spark.range(row_id, row_id + 1, numPartitions=1))

    monkeypatch.setattr(tables, "MAX_PARTS", 4)
    run_concurrently(
        spark, *(partial(append_rows, start_id) for start_id in range(0, 20, 5))
    )
    assert _read_row_set(Table(spark, str(tmp_path)), "id") == {
        (row_id,) for row_id in range(20)
    }


def test_missing_table_reads_as_empty_only_with_schema(table):
    assert table.read("id int").isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_mirror_receives_new_rows_projected_to_its_schema(spark, tmp_path):
    mirror = Connector(
        "parquet",
        {"path": f"{tmp_path}/store/{{table}}"},
        {"user_statistics": "holders"},
    )
    mirror.for_table("user_statistics").append(
        create_small_dataframe(spark, [], "user_id string, transaction_count bigint")
    )
    table = Warehouse(spark, tmp_path / "out", {"user_statistics": mirror}).keyed(
        "user_statistics"
    )
    schema = "user_id string, transaction_count bigint, total_amount double"
    table.seed(create_small_dataframe(spark, [("ann", 1, 1.0)], schema))
    for _ in range(2):
        table.upsert(
            create_small_dataframe(spark, [("bo", 2, 2.0)], schema),
            IdempotencyKey("load"),
        )
    table.compact()
    assert to_rows(spark.read.parquet(f"{tmp_path}/store/holders")) == [
        {"user_id": "bo", "transaction_count": 2}
    ]
    with pytest.raises(ValueError, match="training_runs"):
        Warehouse(spark, tmp_path / "out", {"training_runs": mirror})
    with pytest.raises(ValueError, match="removed from flagged_transactions"):
        Warehouse(spark, tmp_path / "out", {"flagged_transactions": mirror})


def test_reads_inputs_via_connector_and_rejects_missing_columns(
    spark, tmp_path, small_sample
):
    history_df = read_input(
        spark,
        parquet_folder(f"{small_sample}/{{table}}.parquet"),
        "transactions_by_user",
    )
    history_df.drop("card_present").write.parquet(
        f"{tmp_path}/transactions_by_user.parquet"
    )
    with pytest.raises(
        ValueError,
        match="transactions_by_user lacks the declared columns: card_present",
    ):
        feature_store_job(spark, str(tmp_path))


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def materialize_to_file(df: DataFrame) -> Path:
        return Path(materialize(df).inputFiles()[0].removeprefix("file://"))

    unscoped_file = materialize_to_file(spark.range(3))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: materialize_to_file(spark.range(3))
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(
        spark.conf.get(CHECKPOINT_SETTING).removeprefix("file://")
    )
