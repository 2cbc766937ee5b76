"""Z-score standardization of named columns."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_samp, when

from swipewatch.sources import files


@dataclass(frozen=True)
class Scaling:
    """Per-column mean and sample standard deviation. Constant columns have a standard deviation of exactly 0."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute the means and standard deviations of ``columns`` in a single pass."""
        stddev_exprs = (
            when(F.min(name) < F.max(name), stddev_samp(name)).otherwise(0.0)
            for name in columns
        )
        means, stddevs = df.agg(array(*map(avg, columns)), array(*stddev_exprs)).first()
        return cls(
            {name: mean or 0.0 for name, mean in zip(columns, means)},
            dict(zip(columns, stddevs)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        """Load the scaling parameters written by :meth:`save`."""
        return cls(**files.read_json(spark, f"{path}/scaling.json"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters to a new directory."""
        files.publish_json(spark, f"{path}/scaling.json", asdict(self))

    def standardized(self) -> dict[str, Column]:
        """Return a z-score expression per column, or 0 for columns that were constant during fitting."""
        return {
            name: (col(name) - self.means[name]) / stddev if stddev else lit(0.0)
            for name, stddev in self.deviations.items()
        }
