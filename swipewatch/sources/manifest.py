"""A versioned manifest that tracks the active folders of a table or model."""

from collections.abc import Callable
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import SparkSession

from swipewatch.sources import files


class IdempotencyKey(NamedTuple):
    """Identifies a retryable write by its source and a monotonically increasing batch number."""

    source: str
    number: int = 0


class Manifest:
    """A small JSON document that is replaced atomically.

    Writers stage their output in a new folder and then commit it here, so readers never see a partial write
    and a failed run leaves the previous version active. Each version (``edition``) is a new numbered file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = f"{path}/_manifest"
        self._known: dict = {}

    def read(self) -> dict:
        """Return the latest version, or ``{}`` if none exists. Only list the folder if the cache is empty or stale."""
        if not self._known or files.exists(
            self._spark, self._file(self._known["edition"] + 1)
        ):
            latest_path = files.last_matching_path(
                self._spark, f"{self._folder}/*.json"
            )
            self._known = (
                files.read_json(self._spark, latest_path) if latest_path else {}
            )
        return self._known

    def amend(self, update_fn: Callable[[dict], dict]) -> None:
        """Merge the result of ``update_fn`` into the current version and commit it, retrying on write conflicts."""
        while True:
            current = self.read()
            updated = {
                **current,
                **update_fn(current),
                "edition": current.get("edition", 0) + 1,
            }
            with suppress(FileExistsError):
                files.publish_json(self._spark, self._file(updated["edition"]), updated)
                self._known = updated
                return

    def set(self, **entries) -> None:
        """Commit a new version with the given entries set."""
        self.amend(lambda _: entries)

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"
