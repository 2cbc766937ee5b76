"""Topic messages applied as amendments on top of a read-only, externally owned history."""

from pyspark.sql import DataFrame

from swipewatch.operators.picks import Partitioner, anywhere, upsert_rows
from swipewatch.plans.ingestion.decoding import receive_messages
from swipewatch.sources.inputs import Inputs
from swipewatch.sources.messages import as_history_rows
from swipewatch.sources.schemas import HISTORY_KEY
from swipewatch.sources.warehouse import Warehouse


def record_amendments(
    warehouse: Warehouse, inputs: Inputs, job_name: str
) -> tuple[DataFrame, DataFrame]:
    """Upsert the input messages into the amendments table. Return those messages and all stored amendments."""
    messages = receive_messages(warehouse.spark, inputs, warehouse.quarantine(job_name))
    amendments = warehouse.keyed("history_amendments")
    amendments.upsert(as_history_rows(messages))
    return messages, amendments.read()


def apply_amendments(
    history: DataFrame, amendments: DataFrame, partitioner: Partitioner = anywhere
) -> DataFrame:
    """Return the history with the amendments upserted. Existing rows keep their labels; new rows are unlabelled."""
    return upsert_rows(history, amendments, HISTORY_KEY, partitioner)
