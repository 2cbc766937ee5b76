"""Command-line interface with one subcommand per job, plus maintenance commands for the output tables."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swipewatch.jobs import JOBS
from swipewatch.plans.prediction.jobs import MODES
from swipewatch.session import build_session
from swipewatch.sources.buckets import BucketedTable
from swipewatch.sources.connectors import (
    Connector,
    cassandra_keyspace,
    kafka_topic,
    parquet_folder,
)
from swipewatch.sources.inputs import Inputs
from swipewatch.sources.tables import Table
from swipewatch.sources.warehouse import Warehouse
from swipewatch.streaming.runner import STARTING_POSITIONS, StreamOptions

CASSANDRA_PREFIX = "cassandra:"
MAX_DISPLAY_ROWS = 20
PASSTHROUGH_OPTIONS = ("model_dir", "fit_rows", "table_format", "to", "mode", "count")


def _parse_connector(text: str) -> Connector:
    """Parse ``cassandra:KEYSPACE[,TABLE=REMOTE_NAME...]`` or the path of a directory of ``<table>.parquet``."""
    if not text.startswith(CASSANDRA_PREFIX):
        return parquet_folder(f"{text}/{{table}}.parquet")
    keyspace, *table_mappings = text.removeprefix(CASSANDRA_PREFIX).split(",")
    return cassandra_keyspace(
        keyspace, **dict(pair.split("=") for pair in table_mappings)
    )


def _inputs(text: str) -> Inputs:
    return _parse_connector(text) if text.startswith(CASSANDRA_PREFIX) else text


def _add_stream_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("stream").add_argument
    add(
        "--kafka-servers",
        help="read and publish through these brokers instead of folders",
    )
    add(
        "--topic",
        default="raw-transactions",
        help="the broker's topic of payments (default: %(default)s)",
    )
    add(
        "--alert-topic",
        default="fraud-alerts",
        help="the broker's topic of alerts (default: %(default)s)",
    )
    add(
        "--topic-folder",
        help="a folder that holds raw_transactions.parquet, if the inputs do not",
    )
    add(
        "--starting",
        choices=STARTING_POSITIONS,
        default="earliest",
        help="where the very first run begins",
    )
    add("--batch-limit", type=int, help="files, or broker records, per micro-batch")
    add(
        "--interval",
        help="keep running, with a batch this often; for example '30 seconds'",
    )
    add("--forget-after", help="let go of state after this long; for example '45 days'")


def _build_stream_options(arguments: Namespace) -> StreamOptions:
    servers = arguments.kafka_servers
    return StreamOptions(
        source=(
            kafka_topic(servers, arguments.topic) if servers else arguments.topic_folder
        ),
        alert_sink=kafka_topic(servers, arguments.alert_topic) if servers else None,
        starting=arguments.starting,
        batch_limit=arguments.batch_limit,
        interval=arguments.interval,
        forget_after=arguments.forget_after,
    )


def _add_job_options(parser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    """Add the CLI options that match the job's signature."""
    add = parser.add_argument
    parameters = inspect.signature(job).parameters
    parser.set_defaults(run=partial(_run_job, job))
    add(
        "--inputs",
        type=_inputs,
        required=True,
        help="a folder of input tables, or cassandra:KEYSPACE",
    )
    add(
        "--result",
        help="also write the result to this new Parquet folder instead of showing its first rows",
    )
    if "output" in parameters:
        add(
            "--output",
            required=True,
            help="the folder of the output tables, models and checkpoints",
        )
        add(
            "--mirror",
            nargs=2,
            action="append",
            default=[],
            metavar=("TABLE", "STORE"),
            help="also upsert there",
        )
    if "model_dir" in parameters:
        add(
            "--model-dir",
            help="where the fraud model is saved (default: models/fraud in the output folder)",
        )
    if "fit_rows" in parameters:
        add(
            "--fit-rows",
            type=int,
            help="fit on about this many training rows (default: all)",
        )
    if "table_format" in parameters:
        add(
            "--table-format",
            default=parameters["table_format"].default,
            help="default: %(default)s",
        )
    if "to" in parameters:
        add("--to", help="the folder to create")
    if "mode" in parameters:
        add(
            "--mode",
            choices=MODES,
            default=parameters["mode"].default,
            help="default: %(default)s",
        )
    if "count" in parameters:
        add(
            "--count",
            type=int,
            default=parameters["count"].default,
            help="rows per group (default: %(default)s)",
        )
    if "stream" in parameters:
        _add_stream_options(parser)


def build_job_kwargs(spark: SparkSession, arguments: Namespace) -> dict:
    """Build a job's keyword arguments from the parsed CLI arguments."""
    options = {
        name: getattr(arguments, name)
        for name in PASSTHROUGH_OPTIONS
        if name in arguments
    }
    if "output" in arguments:
        mirrors = {table: _parse_connector(store) for table, store in arguments.mirror}
        options["output"] = Warehouse(spark, arguments.output, mirrors)
    if "starting" in arguments:
        options["stream"] = _build_stream_options(arguments)
    return options


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, arguments: Namespace
) -> None:
    result = job(spark, arguments.inputs, **build_job_kwargs(spark, arguments))
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show(MAX_DISPLAY_ROWS)


def _get_table(spark: SparkSession, arguments: Namespace) -> Table | BucketedTable:
    return Warehouse(spark, arguments.output).table(arguments.table)


def show(spark: SparkSession, arguments: Namespace) -> None:
    """Show the first rows of an output table."""
    _get_table(spark, arguments).read().show(MAX_DISPLAY_ROWS)


def export(spark: SparkSession, arguments: Namespace) -> None:
    """Write the current rows of an output table to a new folder of plain Parquet, for other tools."""
    _get_table(spark, arguments).read().write.parquet(arguments.to)


def compact(spark: SparkSession, arguments: Namespace) -> None:
    """Merge the writes to an output table, which makes reading it cheaper."""
    table = _get_table(spark, arguments)
    if isinstance(table, Table):
        table.compact()


def unused(spark: SparkSession, arguments: Namespace) -> None:
    """List the folders that an output table no longer needs. Nothing is deleted."""
    for folder in _get_table(spark, arguments).unused_folders():
        print(folder)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand's help text comes from its function's docstring."""
    parser = ArgumentParser(
        "swipewatch", description="Card-payment risk analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(function: Callable) -> ArgumentParser:
        description = inspect.getdoc(function).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        return subparsers.add_parser(
            function.__name__, help=summary, description=description
        )

    for job in JOBS:
        _add_job_options(add_command(job), job)
    for action in (show, export, compact, unused):
        subparser = add_command(action)
        subparser.set_defaults(run=action)
        subparser.add_argument("table")
        subparser.add_argument(
            "--output", required=True, help="the folder of the output tables"
        )
        if action is export:
            subparser.add_argument("--to", required=True, help="the folder to create")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("swipewatch").setLevel(logging.INFO)
    arguments.run(
        SparkSession.getActiveSession()
        or build_session(f"swipewatch {arguments.command}"),
        arguments,
    )
