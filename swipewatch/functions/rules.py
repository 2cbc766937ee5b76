"""Fallback rules for scoring payments when no trained model is available."""

from pyspark.sql import Column
from pyspark.sql.functions import col, least, lit, when

from swipewatch.functions.flags import is_true, as_indicator

# Rule thresholds. A value must be strictly greater than the threshold to trigger a rule.
ALERT_THRESHOLD = 0.5
HIGH_AMOUNT = 1000
HIGH_RATIO = 5
FOREIGN_LOCATION = "FOREIGN"

# (score, reason) for each outcome of the amount-and-location rules.
HIGH_AMOUNT_OUTCOME = (0.7, "High amount transaction")
FOREIGN_OUTCOME = (0.6, "Foreign transaction")
NORMAL_OUTCOME = (0.1, "Normal transaction")

# Base score, weights and cap for the additive amount-and-ratio score.
BASE_SCORE = 0.1
HIGH_AMOUNT_WEIGHT = 0.3
HIGH_RATIO_WEIGHT = 0.4
MAX_SCORE = 0.99


def is_high_amount() -> Column:
    """Check whether the amount is non-null and exceeds ``HIGH_AMOUNT``."""
    return is_true(col("amount") > HIGH_AMOUNT)


def amount_location_rules() -> dict[str, Column]:
    """Derive ``score`` and ``reason`` from the payment alone. High amount takes precedence over foreign location."""
    is_foreign = col("location") == FOREIGN_LOCATION
    outcomes = zip(
        ("score", "reason"), HIGH_AMOUNT_OUTCOME, FOREIGN_OUTCOME, NORMAL_OUTCOME
    )
    return {
        name: when(is_high_amount(), if_high)
        .when(is_foreign, if_foreign)
        .otherwise(if_normal)
        for name, if_high, if_foreign, if_normal in outcomes
    }


def amount_ratio_score(ratio: Column) -> Column:
    """Score a payment by its amount and its ratio to the user's mean. Both rules must match to raise an alert."""
    terms = (
        HIGH_AMOUNT_WEIGHT * as_indicator(is_high_amount()),
        HIGH_RATIO_WEIGHT * as_indicator(ratio > HIGH_RATIO),
    )
    return least(sum(terms, lit(BASE_SCORE)), lit(MAX_SCORE))


def is_alert(score: Column) -> Column:
    """Check whether a score or probability exceeds the alert threshold."""
    return score > ALERT_THRESHOLD


def alert_prediction(score: Column) -> Column:
    """Return 1.0 if the score raises an alert, else 0.0."""
    return is_true(is_alert(score)).cast("double")
