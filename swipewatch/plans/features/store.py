"""Full builds and incremental refreshes of the feature store used to train the classifier."""

import json
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipewatch.features.columns import FEATURE_COLUMNS, NUMERIC_INPUTS
from swipewatch.features.payments import build_training_features
from swipewatch.operators.joins import (
    estimate_broadcast_bytes,
    join_smaller,
    can_broadcast,
)
from swipewatch.operators.picks import changed_rows
from swipewatch.operators.skew import find_hot_keys, repartition_by_row_count
from swipewatch.plans.ingestion.amendments import apply_amendments, record_amendments
from swipewatch.session import run_concurrently
from swipewatch.sources.changes import take_snapshot
from swipewatch.sources.connectors import Connector
from swipewatch.sources.inputs import (
    Inputs,
    find_maintained_table,
    read_history_and_profiles,
    read_input,
)
from swipewatch.sources.manifest import Manifest
from swipewatch.sources.schemas import USER_KEY
from swipewatch.sources.scratch import materialize, materialize_with_stats
from swipewatch.sources.tables import KeyedTable
from swipewatch.sources.warehouse import Output, Warehouse

STORE_COLUMNS = (*FEATURE_COLUMNS, "is_flagged_fraud")


def history_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute training features for the full input history."""
    history, profiles = read_history_and_profiles(spark, inputs)
    return build_training_features(history, profiles)


def _sources_digest(spark: SparkSession, inputs: Inputs) -> str | None:
    snapshots = [
        take_snapshot(spark, inputs, table)
        for table in ("transactions_by_user", "user_profiles")
    ]
    return (
        None
        if None in snapshots
        else sha256(json.dumps(snapshots, sort_keys=True).encode()).hexdigest()
    )


def _provenance_manifest(warehouse: Warehouse) -> Manifest:
    return Manifest(warehouse.spark, warehouse.checkpoint_dir("feature_store"))


def ensure_feature_store(warehouse: Warehouse, inputs: Inputs) -> bool:
    """Build the feature store if it is missing or its inputs have changed, and return whether it was built.

    External sources do not support change detection, so their features are always rebuilt.
    """
    store = warehouse.keyed("feature_store")
    provenance = _provenance_manifest(warehouse)
    digest = _sources_digest(warehouse.spark, inputs)
    if store.exists() and digest and provenance.read().get("sources", digest) == digest:
        return False
    store.replace(history_features(warehouse.spark, inputs))
    provenance.set(sources=digest)
    return True


def stored_features(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Read the feature store from the ``inputs`` directory, falling back to :func:`ensure_feature_store`."""
    if input_store := find_maintained_table(warehouse.spark, inputs, "feature_store"):
        return input_store.read()
    ensure_feature_store(warehouse, inputs)
    return warehouse.keyed("feature_store").read()


def external_features(spark: SparkSession, table: Connector) -> DataFrame:
    """Read an external feature table without recomputing its values. Raise ``ValueError`` if a column is missing."""
    df = table.for_table("feature_store").read(spark)
    if missing := [name for name in STORE_COLUMNS if name not in df.columns]:
        raise ValueError(f"the feature table lacks the columns: {', '.join(missing)}")
    dtypes = dict.fromkeys(NUMERIC_INPUTS, "double") | dict.fromkeys(
        ("card_present", "is_flagged_fraud"), "boolean"
    )
    return df.select(*STORE_COLUMNS).withColumns(
        {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
    )


def feature_store_job(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Build and store the training table of calendar, trailing 7- and 30-day, user-merchant and profile features."""
    warehouse = Warehouse.of(spark, output)
    digest = _sources_digest(spark, inputs)
    store = warehouse.keyed("feature_store")
    store.upsert(history_features(spark, inputs))
    _provenance_manifest(warehouse).set(sources=digest)
    return store.read().select(*STORE_COLUMNS)


def _changed_features(
    store: KeyedTable, inputs: Inputs, amendments: DataFrame, pending: DataFrame
) -> DataFrame:
    """Recompute features from the ``pending`` users' amended history and return rows that differ from ``store``.

    Except for hot keys, the upsert, recomputation and diff share one partitioning, so no feature row is shuffled.
    """
    history, profiles = read_history_and_profiles(store.spark, inputs)
    users, stats = materialize_with_stats(
        pending.select(*USER_KEY).distinct(), size=estimate_broadcast_bytes(USER_KEY)
    )
    filter_to_users = partial(
        join_smaller, table=users, keys=USER_KEY, how="left_semi", size=stats["size"]
    )
    is_broadcastable = can_broadcast(store.spark, stats["size"])
    user_keys = history.select(*USER_KEY).union(amendments.select(*USER_KEY))
    user_keys, stored = (
        (filter_to_users(user_keys), store.read_keys(filter_to_users))
        if is_broadcastable
        else (user_keys, store.read())
    )
    hot_keys, row_count = run_concurrently(
        store.spark, partial(find_hot_keys, user_keys, USER_KEY), user_keys.count
    )

    def partition_by_user(df: DataFrame) -> DataFrame:
        df = df.filter(~hot_keys.is_hot())
        return (
            repartition_by_row_count(filter_to_users(df), USER_KEY, row_count)
            if is_broadcastable
            else repartition_by_row_count(df, USER_KEY, row_count).join(
                users, *USER_KEY
            )
        )

    recomputed = build_training_features(
        apply_amendments(history, amendments, partition_by_user), profiles, placed=True
    )
    changed = changed_rows(recomputed, stored, USER_KEY, partition_by_user)
    if not hot_keys.found:
        return changed
    hot_history = materialize(
        apply_amendments(
            history,
            amendments,
            lambda df: filter_to_users(df.filter(hot_keys.is_hot())),
        )
    )
    return changed.unionByName(
        changed_rows(
            build_training_features(hot_history, profiles),
            stored.filter(hot_keys.is_hot()),
            USER_KEY,
        )
    )


def feature_store_refresh(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Incrementally update the feature store with new, late-arriving and amended payments from the topic.

    A payment affects later windows and all rows of its user-merchant pair, but never another user's rows.
    So only users with messages are recomputed, and only new or changed rows are upserted.
    """
    warehouse = Warehouse.of(spark, output)
    rebuilt, (messages, amendments) = run_concurrently(
        spark,
        lambda: ensure_feature_store(warehouse, inputs),
        lambda: record_amendments(warehouse, inputs, "feature_store"),
    )
    store = warehouse.keyed("feature_store")
    pending = amendments if rebuilt else messages
    store.upsert(_changed_features(store, inputs, amendments, pending))
    return store.read().select(*STORE_COLUMNS)
