"""Shared pytest fixtures for the Spark session and input directories."""

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from swipewatch.operators.joins import BROADCAST_BYTES_SETTING
from swipewatch.operators.skew import SPLIT_ROWS_SETTING
from swipewatch.session import build_session
from swipewatch.sources.scratch import CHECKPOINT_SETTING
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_inputs

MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "swipewatch-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a zone with a half-hour offset and DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.conf.set(
            CHECKPOINT_SETTING, str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_sample() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    """Force large-scale query plans on small inputs: split and salt keys, and never broadcast unbounded data."""
    overrides = {
        SPLIT_ROWS_SETTING: "12",
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def finished_checks() -> dict[Callable, dict[Callable, Future]]:
    return {}


@pytest.fixture
def check_job(request, job, finished_checks) -> Callable[[Callable], None]:
    """Apply a check to the ``job`` of a parametrized test.

    A job on small tables leaves most cores idle, so the first case runs the check for all selected cases
    concurrently. Each case then reports its own cached result.
    """

    def run(check: Callable[[Callable], None]) -> None:
        test = request.function
        if test not in finished_checks:
            selected_jobs = [
                item.callspec.params["job"]
                for item in request.session.items
                if item.function is test
            ]
            with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
                finished_checks[test] = {
                    selected_job: pool.submit(check, selected_job)
                    for selected_job in selected_jobs
                }
        finished_checks[test][job].result()

    return run
