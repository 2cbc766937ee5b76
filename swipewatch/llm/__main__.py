"""CLI for the corpus operators: ``python -m swipewatch.llm COMMAND --inputs FOLDER --result FOLDER``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from swipewatch.llm import queries
from swipewatch.session import build_session

COMMANDS = (
    queries.classified_documents,
    queries.encoded_documents,
    queries.near_duplicate_report,
    queries.nearest_embeddings,
    queries.packed_pieces,
    queries.page_verdicts,
    queries.personal_data_report,
    queries.repeated_passage_report,
    queries.rotated_conversations,
    queries.rule_quality_report,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator on a corpus directory and write the result as Parquet, reusing the active session if there is one."""
    parser = ArgumentParser(
        "python -m swipewatch.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for query in COMMANDS:
        description = inspect.getdoc(query).replace("``", "")
        subparser = subparsers.add_parser(
            query.__name__, help=description, description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--inputs", required=True, help="the folder of the corpus tables"
        )
        subparser.add_argument(
            "--result", required=True, help="the Parquet folder to create"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"swipewatch {args.command}"
    )
    args.query(spark, args.inputs).write.parquet(args.result)


if __name__ == "__main__":
    main()
