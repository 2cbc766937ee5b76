"""Merchant name normalisation and deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    lower,
    min_by,
    reflect,
    regexp_replace,
    struct,
    trim,
)

from swipewatch.operators.joins import join_smaller, lookup_join
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.scratch import materialize
from swipewatch.sources.warehouse import Output, Warehouse


def _normalise_name(name: Column) -> Column:
    """Normalise a name to lowercase Unicode NFC, with whitespace collapsed and trimmed."""
    # Spark has no function for Unicode normalisation, but ships ICU for its collations.
    nfc_name = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), name, lit(False)
    )
    return trim(regexp_replace(lower(nfc_name), r"\p{IsWhite_Space}+", " "))


def merchant_name_consolidation(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Map each merchant name to its most frequent variant, and store the mapping as ``merchant_names``.

    Names are variants of one merchant if they differ only in case, whitespace or Unicode form. Frequency ties are
    broken by ascending code point order. Null and blank names are excluded.
    """
    payments = (
        read_input(spark, inputs, "transactions_by_user")
        .select("merchant", "user_id")
        .dropna(subset="merchant")
    )
    name_counts = payments.groupBy("merchant").agg(
        count("*").alias("transaction_count")
    )
    variants = materialize(
        name_counts.withColumn("shop", _normalise_name(col("merchant"))).filter(
            "shop != ''"
        )
    )
    merchants = variants.groupBy("shop").agg(
        min_by("merchant", struct(-col("transaction_count"), "merchant")).alias(
            "canonical_merchant"
        ),
        count("*").alias("spelling_count"),
        F.sum("transaction_count").alias("merchant_transaction_count"),
    )
    by_merchant = join_smaller(
        payments, variants.select("merchant", "shop"), ["merchant"], "inner"
    ).groupBy("shop")
    merchants = merchants.join(
        by_merchant.agg(count_distinct("user_id").alias("merchant_unique_users")),
        "shop",
    )
    metric_cols = (
        "spelling_count",
        "merchant_transaction_count",
        "merchant_unique_users",
    )
    table = Warehouse.of(spark, output).plain("merchant_names")
    mapping = lookup_join(variants, merchants, ["shop"])
    table.replace(
        mapping.select(
            "merchant", "canonical_merchant", "transaction_count", *metric_cols
        )
    )
    return table.read()
