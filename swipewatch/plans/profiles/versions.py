"""Profile versioning. The latest ``last_updated`` wins; ties go to the highest ``update_id``, with nulls lowest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from swipewatch.operators.joins import filter_by_batch_keys
from swipewatch.operators.ordered import OrderedGroups
from swipewatch.operators.picks import last_per_key
from swipewatch.operators.stacking import union_by_name
from swipewatch.sources.inputs import Inputs, read_input
from swipewatch.sources.schemas import ID_COLUMNS, PROFILE_SCHEMA, USER_KEY
from swipewatch.sources.scratch import materialize
from swipewatch.sources.warehouse import Output, Warehouse

VERSION_ORDER = ("last_updated", "update_id")


def _stored_versions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return read_input(spark, inputs, "user_profiles").withColumn(
        "update_id", lit(None).cast("long")
    )


def user_profile_upsert(
    spark: SparkSession, inputs: Inputs, output: Output = None
) -> DataFrame:
    """Upsert profiles, handling duplicate, late and out-of-order updates. The latest version replaces the whole row."""
    profiles = Warehouse.of(spark, output).keyed("user_profiles")
    profiles.seed(_stored_versions(spark, inputs))
    updates = read_input(spark, inputs, "user_profile_updates")
    affected_profiles = profiles.read_keys(
        lambda stored: filter_by_batch_keys(stored, updates, USER_KEY)
    )
    profiles.upsert(
        last_per_key(affected_profiles.unionByName(updates), USER_KEY, VERSION_ORDER)
    )
    return profiles.read().select(*PROFILE_SCHEMA)


def profile_as_of_transaction(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Join each payment to the version of its user's profile that was valid at the payment's timestamp.

    The as-of join unions versions and payments into one timeline and takes the running maximum version, so a
    payment never matches more than one version.
    """
    versions = _stored_versions(spark, inputs).unionByName(
        read_input(spark, inputs, "user_profile_updates")
    )
    by_timestamp = versions.dropna(subset="last_updated").groupBy(
        *USER_KEY, col("last_updated").alias("timestamp")
    )
    changes = materialize(
        by_timestamp.agg(
            F.max(struct(*VERSION_ORDER, "risk_score", "spending_pattern")).alias(
                "version"
            )
        )
    )
    payments = read_input(spark, inputs, "transactions_by_user").select(*ID_COLUMNS)
    # Version rows have a null transaction id, so they sort before payments with the same timestamp.
    timeline = OrderedGroups(
        union_by_name([payments, changes]), USER_KEY, ["timestamp", "transaction_id"]
    )
    return (
        timeline.with_running_max("valid", col("version"))
        .filter(isnull("version"))
        .select(
            *payments.columns,
            col("valid.last_updated").alias("profile_updated"),
            col("valid.risk_score").cast("double").alias("risk_score"),
            "valid.spending_pattern",
        )
    )
