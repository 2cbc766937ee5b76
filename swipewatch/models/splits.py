"""Deterministic splits based on a hash of the transaction id, independent of row order, partitioning and other rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from swipewatch.functions.flags import fraud_label

SEED = 42
TRAIN_PERCENT = 80


def _hash_bucket(num_buckets: int, *salt: Column) -> Column:
    return pmod(xxhash64("transaction_id", lit(SEED), *salt), lit(num_buckets))


def with_label_and_split(payments: DataFrame) -> DataFrame:
    """Add the 0/1 ``label`` and a ``split`` of ``train`` or ``test``. Retries of a payment get the same split."""
    split = when(_hash_bucket(100) < TRAIN_PERCENT, "train").otherwise("test")
    return payments.withColumns({"label": fraud_label(), "split": split})


def is_train() -> Column:
    """Return whether a row belongs to the training set."""
    return col("split") == "train"


def fold_number(num_folds: int) -> Column:
    """Return a zero-based cross-validation fold, assigned independently of the train/test split."""
    return _hash_bucket(num_folds, lit("fold"))


def is_sampled(fraction: float) -> Column:
    """Return whether a row is in a sample of the given fraction, drawn independently of the split and folds."""
    return _hash_bucket(2**53, lit("sample")) < fraction * 2**53
