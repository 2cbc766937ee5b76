"""Serving-time payment features, computed from the minimum required history.

Windows look back at most 30 days. Older payments only contribute user-merchant aggregates and the last location,
so they are pre-aggregated to one row per user and merchant before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    struct,
    unix_micros,
)

from swipewatch.features.pairs import PAIR_KEYS, pair_rollup
from swipewatch.features.payments import LONG_DAYS, select_features, with_context
from swipewatch.functions.clock import DAY
from swipewatch.functions.money import (
    LARGE_AMOUNT_THRESHOLD,
    has_large_sums,
    has_message_amounts,
    rounded_amount,
    stored_amount,
)
from swipewatch.operators.joins import join_smaller, build_key_filter, without_keys_of
from swipewatch.operators.rollup import Rollup
from swipewatch.operators.stacking import union_by_name
from swipewatch.sources.schemas import HISTORY_KEY, PAYMENT_SCHEMA, USER_KEY
from swipewatch.sources.scratch import materialize

MAX_LOOKBACK = LONG_DAYS * DAY


def _compact_partial_aggregates(
    partials: DataFrame, rollup: Rollup, is_earlier: Column
) -> DataFrame:
    """Merge partial aggregates by user, merchant and ``is_earlier``, keeping each group's latest payment."""
    agg_exprs = [
        value.alias(name) for name, value in rollup.merging().aggregates().items()
    ]
    latest_payment = F.max(struct("timestamp", "transaction_id", "location")).alias(
        "_last"
    )
    grouped = partials.groupBy(*PAIR_KEYS, is_earlier.alias("_side"))
    return (
        grouped.agg(*agg_exprs, latest_payment)
        .select("*", "_last.*")
        .drop("_side", "_last")
    )


def build_archive(payments: DataFrame, *previous_archives: DataFrame) -> DataFrame:
    """Pre-aggregate payments that have aged out of every window and merge them with ``previous_archives``."""
    rollup = pair_rollup(sent=True)
    return _compact_partial_aggregates(
        union_by_name([rollup.as_partials(payments), *previous_archives]),
        rollup,
        lit(True),
    )


def _split_by_precision(df: DataFrame) -> list[DataFrame]:
    """Split rows by the precision their user needs, so only users with large amounts use slow 38-digit sums."""
    if not has_message_amounts(df):
        return [df]
    bigint_casts = {
        name: col(name).try_cast("bigint") for name in ("amount_cents", "max_cents")
    }
    downcast_df = df.withColumns(bigint_casts | {"amount": stored_amount()})
    large_amount_users = (
        df.filter((F.abs("amount") >= LARGE_AMOUNT_THRESHOLD) | has_large_sums())
        .select(*USER_KEY)
        .distinct()
    )
    if large_amount_filter := build_key_filter(large_amount_users, "user_id"):
        return [
            without_keys_of(downcast_df, materialize(large_amount_users), USER_KEY),
            large_amount_filter(df),
        ]
    return [downcast_df]


def _compute_features(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute features for the incoming payments in ``df``, which mixes individual and pre-aggregated rows."""
    rollup = pair_rollup(sent=has_message_amounts(df))
    partials = df.withColumns(
        {
            name: coalesce(name, expr)
            for name, expr in {**rollup.sums, **rollup.maxima}.items()
        }
    )
    enriched = with_context(partials, profiles, rollup.merging()).filter(
        isnotnull("_incoming")
    )
    return select_features(enriched.withColumn("user_id", col("_incoming.user_id")))


def build_serving_features(
    incoming: DataFrame,
    history: DataFrame,
    profiles: DataFrame,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Build the features that training would compute for ``incoming`` (unique by id) once it is in the history.

    Incoming payments replace ``history`` rows with the same id and contribute to each other's features. Payments with
    a null user have no history. ``archive`` holds pre-aggregated older payments, which must be outside every window.
    """
    rollup = pair_rollup(sent=has_message_amounts(incoming))
    event_micros = unix_micros("timestamp")
    surrogate_user_id = concat(lit("\0"), "transaction_id")
    incoming = incoming.select(*HISTORY_KEY, *PAYMENT_SCHEMA).withColumns(
        {
            "user_id": coalesce("user_id", surrogate_user_id),
            "amount": rounded_amount(),
            "_incoming": struct("user_id"),
        }
    )
    time_bounds = incoming.groupBy(*USER_KEY).agg(
        (F.min(event_micros) - MAX_LOOKBACK).alias("_start"),
        F.max(event_micros).alias("_end"),
    )

    user_history = join_smaller(
        history.select(*HISTORY_KEY, *PAYMENT_SCHEMA), time_bounds, USER_KEY, "inner"
    )
    user_history = without_keys_of(
        user_history, incoming, ["transaction_id"], like=history
    )
    is_in_range = event_micros.between(col("_start"), col("_end"))
    in_range_df = user_history.filter(is_in_range).drop("_start", "_end")
    partials = rollup.as_partials(user_history.filter(~is_in_range))
    if archive is not None:
        partials = union_by_name(
            [partials, join_smaller(archive, time_bounds, USER_KEY, "inner")]
        )
    combined = materialize(
        union_by_name(
            [
                incoming,
                in_range_df,
                _compact_partial_aggregates(
                    partials, rollup, event_micros < col("_start")
                ),
            ]
        )
    )
    return union_by_name(
        [
            _compute_features(subset, profiles)
            for subset in _split_by_precision(combined)
        ]
    )
