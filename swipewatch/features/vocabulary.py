"""Vocabularies and one-hot encoding for categorical inputs.

Merchant cardinality grows with the data. Unlike Spark ML's ``StringIndexer``, which holds all values in a single
process, the vocabulary is stored as a table and applied with a join.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    isnull,
    lit,
)

from swipewatch.features.columns import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from swipewatch.operators.joins import estimate_broadcast_bytes, join_smaller
from swipewatch.operators.ordered import OrderedGroups
from swipewatch.operators.skew import find_hot_keys
from swipewatch.sources import files
from swipewatch.sources.scratch import materialize_with_stats

ENTRY_SCHEMA = "category string, row_count bigint, category_index bigint"


@dataclass(frozen=True)
class Vocabulary:
    """Persisted values of each categorical input, indexed from 0 by descending frequency, then by value.

    Each input ends with a null-category sentinel entry for missing and unseen values.
    """

    spark: SparkSession
    path: str
    lengths: dict[str, int]
    byte_sizes: dict[str, int]

    @classmethod
    def fit(cls, df: DataFrame, path: str) -> "Vocabulary":
        """Count category frequencies in ``df`` and write the vocabulary to a new directory at ``path``."""
        spark = df.sparkSession
        names = list(CATEGORICAL_INPUTS)
        values = df.unpivot([], names, "input_name", "category").withColumn(
            "rows", lit(1)
        )
        sentinels = spark.range(1, numPartitions=1).select(
            explode(lit(names)), lit(None), lit(0)
        )
        counts = (
            values.union(sentinels)
            .groupBy("input_name", "category")
            .agg(F.sum("rows").alias("row_count"))
        )

        is_input = {name: col("input_name") == name for name in names}
        counts, stats = materialize_with_stats(
            counts.withColumns(
                {"is_extra": isnull("category"), "rarity": -col("row_count")}
            ),
            **{f"{name}_entries": count_if(is_input[name]) for name in names},
            **{
                f"{name}_bytes": estimate_broadcast_bytes(
                    ["category", "row_count"], is_input[name]
                )
                for name in names
            },
        )
        cardinalities = {name: stats[f"{name}_entries"] - 1 for name in names}
        sizes = {
            "lengths": cardinalities,
            "byte_sizes": {name: stats[f"{name}_bytes"] for name in names},
        }

        hot_keys = find_hot_keys(counts, ["input_name"], max(cardinalities.values()))
        ranked = OrderedGroups(
            counts, ["input_name"], ["is_extra", "rarity", "category"], hot=hot_keys
        ).with_row_number("place")
        entries = ranked.select(
            "input_name",
            "category",
            "row_count",
            (col("place") - 1).alias("category_index"),
        )
        entries.write.parquet(path, partitionBy="input_name")
        files.publish_json(spark, f"{path}/_sizes.json", sizes)
        return cls(spark, path, **sizes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load the vocabulary that :meth:`fit` wrote to ``path``."""
        return cls(spark, path, **files.read_json(spark, f"{path}/_sizes.json"))

    def entries(self) -> DataFrame:
        """Read the vocabulary entries for all inputs."""
        df = self.spark.read.schema(f"{ENTRY_SCHEMA}, input_name string").parquet(
            self.path
        )
        return df.select("input_name", "category", "row_count", "category_index")

    def index(self, df: DataFrame) -> DataFrame:
        """Add ``<input>_index`` and ``<input>_frequency`` for each input; both are null for a null or unseen value."""
        for name in CATEGORICAL_INPUTS:
            entries = self.spark.read.schema(ENTRY_SCHEMA).parquet(
                f"{self.path}/input_name={name}"
            )
            entries = entries.toDF(name, f"{name}_frequency", f"{name}_index")
            df = join_smaller(df, entries, [name], "left", size=self.byte_sizes[name])
        return df

    def one_hot(self, features: DataFrame) -> DataFrame:
        """Build sparse vectors from the numeric inputs, ``card_present`` and a one-hot block per categorical input.

        Null and unseen values are encoded as an all-zero block.
        """
        cardinalities = (self.lengths[name] for name in CATEGORICAL_INPUTS)
        *offsets, vector_size = accumulate(
            cardinalities, initial=len(NUMERIC_INPUTS) + 1
        )
        indices = (
            (offset + col(f"{name}_index")).cast("int")
            for name, offset in zip(CATEGORICAL_INPUTS, offsets)
        )
        return self.index(features).select(
            "transaction_id",
            lit(vector_size).alias("vector_size"),
            array(*NUMERIC_INPUTS).cast("array<double>").alias("numeric_values"),
            col("card_present").cast("int"),
            array_compact(array(*indices)).alias("hot_positions"),
        )
