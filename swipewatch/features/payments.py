"""Payment features: calendar fields, trailing window aggregates, user-merchant statistics and user profile.

Training, backtesting and scoring share the same final projection, which keeps feature definitions consistent.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, try_divide

from swipewatch.features.columns import FEATURE_COLUMNS, NUMERIC_INPUTS, PAIR_FEATURES
from swipewatch.features.pairs import (
    PAIR_KEYS,
    pair_rollup,
    with_cumulative_pair_statistics,
)
from swipewatch.functions.clock import DAY, calendar_features
from swipewatch.functions.flags import is_card_not_present, as_indicator
from swipewatch.functions.money import (
    amount_sums,
    amount_in_cents,
    stddev_from_sums,
    has_message_amounts,
    mean,
    ratio_to_mean,
    square_sums,
    cents_to_units,
)
from swipewatch.operators.joins import join_smaller
from swipewatch.operators.rollup import Rollup
from swipewatch.operators.skew import HotKeys, find_hot_keys, repartition_by_row_count
from swipewatch.operators.spread_windows import hot_key_windows
from swipewatch.operators.stacking import union_by_name
from swipewatch.operators.time_windows import (
    EVENT_MICROS,
    TimeWindow,
    unsplit_key_windows,
    with_event_micros,
)
from swipewatch.session import run_concurrently
from swipewatch.sources.schemas import HISTORY_KEY, PAYMENT_SCHEMA, USER_KEY
from swipewatch.sources.scratch import materialize

SHORT_DAYS, LONG_DAYS = 7, 30
LABEL_COLUMN = "is_flagged_fraud"


def select_profile_inputs(profiles: DataFrame) -> DataFrame:
    """Select the profile columns used for scoring. The card type always comes from the payment."""
    return profiles.select(
        "user_id", col("risk_score").cast("double"), "spending_pattern"
    )


def same_location() -> Column:
    """Return 1 if ``location`` and ``prev_location`` are non-null and equal, else 0."""
    return as_indicator(col("location") == col("prev_location"))


def distinct_count_window() -> TimeWindow:
    """Build the window that counts distinct merchants and locations over the last ``LONG_DAYS`` days."""
    distinct_columns = {
        "unique_merchants_last_30days": "merchant",
        "unique_locations_last_30days": "location",
    }
    return TimeWindow(LONG_DAYS * DAY, distinct=distinct_columns)


def build_training_features(
    history: DataFrame, profiles: DataFrame, *, placed: bool = False
) -> DataFrame:
    """Build the features and label for every stored payment, filling null numeric features with 0.

    User-merchant statistics cover the pair's full history, including later payments. Use
    :func:`build_point_in_time_features` to avoid leaking future data. See :func:`with_context` for ``placed``.
    """
    payments = history.select(*HISTORY_KEY, *PAYMENT_SCHEMA, LABEL_COLUMN)
    rollup = pair_rollup(sent=has_message_amounts(payments))
    return select_features(
        with_context(payments, profiles, rollup, placed=placed), LABEL_COLUMN
    )


def build_point_in_time_features(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Like :func:`build_training_features`, but compute user-merchant statistics as of each payment's timestamp."""
    payments = history.select(*HISTORY_KEY, *PAYMENT_SCHEMA, LABEL_COLUMN)
    payments = materialize(
        with_cumulative_pair_statistics(payments, "past_user_merchant", strict=False)
    )
    df = with_context(payments, profiles, pair_rollup())
    return select_features(
        df.withColumns({name: col(f"past_{name}") for name in PAIR_FEATURES}),
        LABEL_COLUMN,
    )


def _spending_window(days: int, from_message: bool) -> TimeWindow:
    sums = {
        f"{name}_{days}": value for name, value in amount_sums(from_message).items()
    }
    sums[f"transactions_last_{days}days"] = lit(1)
    return TimeWindow(
        days * DAY,
        sums=sums,
        maxima={f"max_cents_{days}": amount_in_cents(from_message)},
    )


def _feature_windows(from_message: bool) -> list[TimeWindow]:
    long_window = _spending_window(LONG_DAYS, from_message)
    extra_sums = {
        f"{name}_30": value for name, value in square_sums(from_message).items()
    }
    extra_sums["card_not_present_last_30days"] = as_indicator(is_card_not_present())
    return [
        _spending_window(SHORT_DAYS, from_message),
        replace(long_window, sums=long_window.sums | extra_sums),
        distinct_count_window(),
    ]


def with_context(
    payments: DataFrame, profiles: DataFrame, rollup: Rollup, *, placed: bool = False
) -> DataFrame:
    """Add window aggregates, the previous location, user-merchant statistics and profile columns.

    Regular users need a single shuffle by user. Hot users are split across many tasks to mitigate skew.
    Set ``placed`` if ``payments`` contains no hot users and is already partitioned by user.
    """
    spark, profiles = payments.sparkSession, select_profile_inputs(profiles)
    hot_keys = (
        HotKeys(tuple(USER_KEY), {}, 0) if placed else find_hot_keys(payments, USER_KEY)
    )
    windows = _feature_windows(has_message_amounts(payments))
    window_kwargs = {
        "windows": windows,
        "ties": "transaction_id",
        "previous": {"prev_location": "location"},
    }

    def enrich_regular_users() -> DataFrame:
        df = (
            payments
            if placed
            else repartition_by_row_count(
                payments.filter(~hot_keys.is_hot()), USER_KEY, payments.count()
            )
        )
        df = rollup.beside(with_event_micros(df), order=EVENT_MICROS)
        return unsplit_key_windows(df, USER_KEY, **window_kwargs).join(
            profiles, "user_id", "left"
        )

    def enrich_hot_users() -> DataFrame:
        df = materialize(payments.filter(hot_keys.is_hot()))
        windowed, pair_totals = run_concurrently(
            spark,
            lambda: hot_key_windows(
                df.drop(*rollup.sums, *rollup.maxima), hot_keys, **window_kwargs
            ),
            lambda: materialize(rollup.of(df)),
        )
        enriched = join_smaller(
            windowed, pair_totals, PAIR_KEYS, "left", like=df, match_nulls=True
        )
        # Safe to broadcast: there are at most MAX_HOT_KEYS hot-user profiles.
        return enriched.join(
            broadcast(profiles.filter(hot_keys.is_hot())), "user_id", "left"
        )

    return (
        union_by_name(run_concurrently(spark, enrich_regular_users, enrich_hot_users))
        if hot_keys.found
        else enrich_regular_users()
    )


def select_features(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive the feature columns from the output of :func:`with_context` and append ``extra_columns``."""
    from_message = has_message_amounts(df)
    features = {
        **calendar_features(),
        "amount": col("amount") if from_message else cents_to_units(amount_in_cents()),
        "stddev_amount_last_30days": stddev_from_sums(
            "amount_cents_30", "amount_squares_30", "amount_count_30", from_message
        ),
        "amount_vs_avg_ratio": ratio_to_mean("amount_cents_30", "amount_count_30"),
        "same_as_prev_location": same_location(),
        "card_not_present_ratio": try_divide(
            "card_not_present_last_30days", "transactions_last_30days"
        ),
    }
    for days in (SHORT_DAYS, LONG_DAYS):
        features[f"avg_amount_last_{days}days"] = mean(
            f"amount_cents_{days}", f"amount_count_{days}"
        )
        features[f"max_amount_last_{days}days"] = cents_to_units(f"max_cents_{days}")
        features[f"total_amount_last_{days}days"] = cents_to_units(
            f"amount_cents_{days}"
        )
    return (
        df.withColumns(features)
        .select(*FEATURE_COLUMNS, *extra_columns)
        .fillna(0, list(NUMERIC_INPUTS))
    )
