"""Tests for running corpus operators from the CLI and on executors without the library installed."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import col, lit, repeat, when

import swipewatch
from swipewatch.llm.__main__ import main
from swipewatch.llm.tasks import BATCH_BYTES, BATCH_BYTES_SETTING, prepare_workers
from tests.llm.corpora import run_specification
from tests.support import assert_same_rows, settings

SUBPROCESS_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from swipewatch.llm.simhash.fingerprints import with_fingerprints
from swipewatch.session import build_session
spark = build_session("elsewhere", {"spark.master": "local[1]", "spark.ui.enabled": "false"})
assert with_fingerprints(spark.sql("SELECT '' AS text"), 3).first().fingerprint == 0
"""


def test_cli_writes_result(spark, small_sample, tmp_path):
    main(
        [
            "page_verdicts",
            "--inputs",
            small_sample,
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_specification("page_verdicts", small_sample, "pages"),
    )


def test_workers_receive_untruncated_texts_in_size_limited_batches(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"sizes": [[len(text) for text in batch["text"].to_pylist()]]}
            )

    prepare_workers(spark)
    size = when(col("id") == 0, 3 * BATCH_BYTES).otherwise(10_000)
    texts = spark.range(1000, numPartitions=1).select(
        repeat(lit("a"), size).alias("text")
    )
    batches = [
        row.sizes
        for row in texts.mapInArrow(get_text_lengths, "sizes array<long>").collect()
    ]
    assert sum(batches, []) == [3 * BATCH_BYTES] + [10_000] * 999
    assert max(sum(sizes[:-1]) for sizes in batches) <= BATCH_BYTES


def test_preserves_user_configured_batch_size(spark):
    with settings(spark, {BATCH_BYTES_SETTING: "12345"}):
        prepare_workers(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "12345"


def test_ships_library_to_workers_that_cannot_import_it(tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        SUBPROCESS_SCRIPT,
        str(Path(swipewatch.__file__).parents[1]),
    ]
    subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        check=True,
        capture_output=True,
        timeout=300,
    )
