"""Versioned model storage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from swipewatch.sources import files
from swipewatch.sources.manifest import Manifest


class ModelStore:
    """Versioned store for a single model. A version becomes visible only after it is fully written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._manifest = Manifest(spark, self.path)

    def current(self) -> str | None:
        """Return the directory of the current version, or None if no version has been committed."""
        version = self._manifest.read().get("version")
        return version and f"{self.path}/{version}"

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new directory to write to, and commit it as the current version if the block succeeds."""
        version = f"version-{files.unique_name()}"
        yield f"{self.path}/{version}"
        self._manifest.set(version=version)
