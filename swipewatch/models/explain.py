"""Global feature importances and per-alert feature attribution for the classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    explode,
    lit,
    percentile_approx,
    sort_array,
    struct,
    transform,
    when,
)

from swipewatch.features.columns import MODEL_INPUTS
from swipewatch.models.classifier import FraudModel, with_slots, with_vectors
from swipewatch.models.slots import SLOT_VALUES_COLUMN

MEDIAN_ACCURACY = 1000
NO_SINGLE_CAUSE = "Unusual combination of inputs"


def input_importances(model: FraudModel) -> dict[str, float]:
    """Return each input's impurity-based importance in a tree ensemble, summed over a categorical input's slots."""
    if not hasattr(model.classifier, "featureImportances"):
        raise ValueError("importances need a model that is made of trees")
    importances = dict.fromkeys(MODEL_INPUTS, 0.0)
    for slot, importance in zip(
        model.slots, model.classifier.featureImportances.toArray()
    ):
        importances[slot.input_name] += float(importance)
    return importances


def compute_slot_medians(model: FraudModel, features: DataFrame) -> list[float]:
    """Return the approximate median of each vector slot over ``features``, as a baseline for a typical payment."""
    slots_df = with_vectors(features, model.vocabulary).select(
        col(SLOT_VALUES_COLUMN).alias("slots")
    )
    median_exprs = (
        percentile_approx(col("slots")[index], 0.5, MEDIAN_ACCURACY)
        for index in range(len(model.slots))
    )
    return [median or 0.0 for median in slots_df.agg(*median_exprs).first()]


def explain_alerts(
    model: FraudModel, alerts: DataFrame, baseline: list[float], top_n: int = 3
) -> DataFrame:
    """Return up to ``top_n`` inputs that increased each alert's fraud probability the most.

    ``alerts`` holds scored feature rows, one per transaction id. Uses feature ablation: each alert is rescored once
    per input, with that input set to its ``baseline`` value. The input's contribution is the drop in probability.
    """
    original = with_vectors(alerts, model.vocabulary).select(
        "transaction_id", "fraud_probability", col(SLOT_VALUES_COLUMN).alias("slots")
    )
    variants = original.withColumn("input_name", explode(lit(list(MODEL_INPUTS))))
    ablated_slots = {
        slot: when(col("input_name") == slot.input_name, baseline[index]).otherwise(
            col("slots")[index]
        )
        for index, slot in enumerate(model.slots)
    }
    rescored = model.with_probability(with_slots(variants, ablated_slots), "if_typical")
    effect = struct(
        (col("if_typical") - col("fraud_probability")).alias("change"), "input_name"
    )
    effects = rescored.groupBy("transaction_id").agg(
        sort_array(collect_list(effect)).alias("effects")
    )

    top_effects = F.filter(F.slice("effects", 1, top_n), lambda x: x["change"] < 0)
    reason = concat(lit("Unusual "), array_join(top_effects["input_name"], ", "))
    return effects.select(
        "transaction_id",
        when(array_size(top_effects) > 0, reason)
        .otherwise(NO_SINGLE_CAUSE)
        .alias("reason"),
        top_effects["input_name"].alias("top_inputs"),
        transform(top_effects, lambda x: -x["change"]).alias("contributions"),
    )
