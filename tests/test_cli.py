"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from swipewatch.cli import build_parser, build_job_kwargs, main
from swipewatch.jobs import JOBS
from swipewatch.sources.connectors import kafka_topic
from swipewatch.streaming.runner import StreamOptions
from tests.support import assert_same_rows, run_specification


@pytest.mark.parametrize(
    "command", [[], *([job.__name__] for job in JOBS)], ids=" ".join
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: swipewatch" in capsys.readouterr().out


def test_job_that_writes_tables_requires_output_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["feature_store_job", "--inputs", "somewhere"])
    assert "--output" in capsys.readouterr().err


def test_options_are_parsed_into_connectors(spark, tmp_path):
    args = build_parser().parse_args(f"""
        prediction_job --inputs cassandra:cards,user_profiles=users --output {tmp_path}
        --kafka-servers broker:9092 --starting latest --mirror predictions cassandra:cards
        """.split())
    job_kwargs = build_job_kwargs(spark, args)
    assert args.inputs.for_table("user_profiles").options == {
        "keyspace": "cards",
        "table": "users",
    }
    assert job_kwargs["output"].keyed("predictions").mirror.options == {
        "keyspace": "cards",
        "table": "predictions",
    }
    assert job_kwargs["mode"] == "streaming"
    topics = kafka_topic("broker:9092", "raw-transactions"), kafka_topic(
        "broker:9092", "fraud-alerts"
    )
    assert job_kwargs["stream"] == StreamOptions(*topics, starting="latest")


def test_runs_job_and_table_maintenance_commands(spark, small_sample, tmp_path, capsys):
    output_args = ["--output", str(tmp_path / "out")]
    predict_args = [
        "prediction_job",
        "--mode",
        "batch",
        "--inputs",
        small_sample,
        *output_args,
    ]
    main(predict_args)
    assert "fraud_probability" in capsys.readouterr().out
    main([*predict_args, "--result", str(tmp_path / "result")])
    expected = run_specification("stored_payment_predictions", small_sample)
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), expected)

    main(["compact", "predictions", *output_args])
    main(["unused", "predictions", *output_args])
    assert len(capsys.readouterr().out.splitlines()) == 2
    main(["export", "predictions", *output_args, "--to", str(tmp_path / "export")])
    assert pq.read_table(tmp_path / "export").num_rows == expected.num_rows
    main(["show", "fraud_alerts", *output_args])
    assert "NEW" in capsys.readouterr().out
