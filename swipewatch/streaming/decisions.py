"""Stream-stream join of fraud alerts and review decisions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
)

from swipewatch.functions.clock import SECOND, micros_between
from swipewatch.operators.skew import HotKeys, find_hot_keys
from swipewatch.sources.inputs import read_input
from swipewatch.sources.manifest import IdempotencyKey, Manifest
from swipewatch.sources.scratch import materialize
from swipewatch.sources.tables import KeyedTable
from swipewatch.sources.topics import file_stream
from swipewatch.sources.warehouse import Output, Warehouse
from swipewatch.streaming.runner import Stream, StreamOptions

# Spark would add INTERVAL 168 HOURS as seven calendar days in the session time zone, which is sensitive to DST.
DECISION_WINDOW = "make_interval(0, 0, 0, 0, 168)"
# Minimum number of salts per payment. Decisions are hashed across the salts, and alerts are replicated to each one.
JOIN_SALTS = 4
MATCH_SCHEMA = """
    alert_id string, transaction_id string, decision_id bigint, decided_at timestamp, is_confirmed_fraud boolean,
    wait_seconds double
"""


def join_decisions_in_window(
    alerts: DataFrame,
    decisions: DataFrame,
    hot_keys: HotKeys,
    watermark_delay: str | None = None,
) -> DataFrame:
    """Join each alert to all decisions on its payment in the following seven days. Either side may arrive first."""
    num_salts = JOIN_SALTS * hot_keys.salt_count()
    alerts = alerts.filter(isnotnull("timestamp")).select(
        "alert_id",
        "transaction_id",
        "timestamp",
        explode(sequence(lit(0), num_salts - 1)).alias("salt"),
    )
    decisions = decisions.select(
        "decision_id",
        "decided_at",
        "is_confirmed_fraud",
        col("transaction_id").alias("subject"),
        pmod(F.hash("decision_id"), num_salts).alias("own_salt"),
    )
    if watermark_delay:
        alerts = alerts.withWatermark("timestamp", watermark_delay)
        decisions = decisions.withWatermark("decided_at", watermark_delay)
    decisions = decisions.dropDuplicates(["decision_id", "decided_at"])
    in_window = (
        f"decided_at >= timestamp AND decided_at <= timestamp + {DECISION_WINDOW}"
    )
    return alerts.join(
        decisions, expr(f"transaction_id = subject AND salt = own_salt AND {in_window}")
    ).select(
        "alert_id",
        "transaction_id",
        "decision_id",
        "decided_at",
        "is_confirmed_fraud",
        (micros_between("timestamp", "decided_at") / SECOND).alias("wait_seconds"),
    )


def _hot_payment_keys(stream: Stream) -> HotKeys:
    """Return the payment keys with skewed decision counts. Computed only once, as the join state depends on them."""
    manifest = Manifest(stream.spark, f"{stream.checkpoint}/hot_payments")
    if not manifest.read():
        backlog = read_input(stream.spark, stream.inputs, "review_decisions").select(
            "transaction_id", "decision_id"
        )
        hot_keys = find_hot_keys(backlog.distinct(), ["transaction_id"])
        manifest.set(
            row_counts=list(hot_keys.row_counts.items()), piece_rows=hot_keys.piece_rows
        )
    return HotKeys(
        ("transaction_id",),
        dict(manifest.read()["row_counts"]),
        manifest.read()["piece_rows"],
    )


def _store_matches(
    table: KeyedTable, batch: DataFrame, delivery: IdempotencyKey
) -> None:
    """Upsert matches and unmatched alerts. An alert's null-decision placeholder row is replaced by its first match."""
    batch = materialize(batch, table.spark)
    matches = batch.filter(isnotnull("decision_id"))
    new_alerts = batch.filter(isnull("decision_id"))
    matched_ids = matches.select("alert_id").distinct()
    unmatched_alerts = new_alerts.join(matched_ids, "alert_id", "left_anti")
    placeholder_keys = (
        matched_ids.withColumn("decision_id", lit(None).cast("long"))
        if table.exists()
        else None
    )
    table.upsert(
        matches.unionByName(unmatched_alerts), delivery, remove=placeholder_keys
    )


def stream_alert_decision_join(
    spark: SparkSession,
    inputs: str,
    output: Output = None,
    *,
    stream: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Track each alert's decisions within seven days and the time to decision, including alerts still unmatched."""
    warehouse = Warehouse.of(spark, output)
    table = warehouse.keyed("alert_decisions")
    job = Stream("alert_decisions", warehouse, inputs, stream)
    alerts = file_stream(spark, inputs, "fraud_alerts", stream.batch_limit)
    decisions = file_stream(spark, inputs, "review_decisions", stream.batch_limit)
    matches = join_decisions_in_window(
        alerts, decisions, _hot_payment_keys(job), stream.forget_after
    )
    combined_df = matches.unionByName(
        alerts.select("alert_id", "transaction_id"), allowMissingColumns=True
    )
    job.for_each_batch(combined_df, partial(_store_matches, table))
    return table.read(MATCH_SCHEMA)
