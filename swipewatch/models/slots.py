"""Slot layout of the classifier's feature vector.

Spark's trees store features densely, so one-hot encoding would add a training column for every merchant. Instead,
a category's vocabulary index is encoded as nominal digits, using enough digits to give each category a unique
encoding. Null and unseen values map to the index one past the end of the vocabulary. An additional continuous
slot holds the log-scaled index, which orders categories from most to least frequent.
"""

from collections.abc import Mapping
from typing import NamedTuple

from swipewatch.features.columns import CATEGORICAL_INPUTS, NUMERIC_INPUTS

DIGIT_BASE = 32
DIGIT_SUFFIX = "_digit"
UNKNOWN_CARD_PRESENT = 0.5
# Column that holds the feature vector as a plain array.
SLOT_VALUES_COLUMN = "slot_values"


class Slot(NamedTuple):
    """A SQL expression over the input and ``<input>_index`` columns. ``values`` is a nominal slot's cardinality."""

    name: str
    input_name: str
    sql: str
    values: int | None = None


def build_slots(vocab_sizes: Mapping[str, int]) -> list[Slot]:
    """Build the continuous slots, followed by the nominal digit slots, for the given vocabulary sizes."""
    continuous = [
        Slot(f"{name}_value", name, f"coalesce(double({name}), 0D)")
        for name in NUMERIC_INPUTS
    ]
    continuous.append(
        Slot(
            "presence",
            "card_present",
            f"coalesce(double(card_present), {UNKNOWN_CARD_PRESENT}D)",
        )
    )
    nominal = []
    for name in CATEGORICAL_INPUTS:
        max_index = vocab_sizes[name]
        index_sql = f"coalesce(bigint({name}_index), {max_index}L)"
        place_value = 1
        continuous.append(Slot(f"{name}_rarity", name, f"log1p({index_sql})"))
        while place_value <= max(max_index, 1):
            digit_sql = f"double({index_sql} div {place_value} % {DIGIT_BASE})"
            cardinality = min(DIGIT_BASE, max(max_index // place_value + 1, 2))
            nominal.append(
                Slot(
                    f"{name}_{place_value}{DIGIT_SUFFIX}", name, digit_sql, cardinality
                )
            )
            place_value *= DIGIT_BASE
    return continuous + nominal
