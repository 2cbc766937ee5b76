"""Exact blockwise top-k search of a query set against all vectors.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task runs the threshold
algorithm on one (shard, block) pair, and only each query's top k per shard are merged. Nothing is broadcast.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
)

from swipewatch.llm.search.threshold import NO_SCORE, SortedLists
from swipewatch.llm.tasks import prepare_workers
from swipewatch.operators.picks import top_per_key

# Target number of vector components per shard or block, so the row count depends on the vector dimension.
COMPONENTS_PER_TASK = 2**20
QUERIES_PER_BATCH = 256


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null where it is not finite or does not fit in 62 bits."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**62, floor(x)))


def top_k_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    components_per_task: int = COMPONENTS_PER_TASK,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for up to ``k`` top vectors per query.

    Both DataFrames need ``vec_id`` and ``vector``, an integer array; other columns are ignored. A query never
    matches a vector with the same id. Ties are broken by smaller id.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are zero-padded.
    Duplicate ids in ``vectors`` are separate candidates; for duplicate query ids, only the smallest vector is used.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    prepare_workers(vectors.sparkSession)
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(
        queries
    ).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    num_shards, num_blocks = (
        _parts(df, components_per_task) for df in (vectors, queries)
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(shard) and len(block):
            dim = max(
                1,
                *(
                    pc.max(pc.list_value_length(table["vector"])).as_py()
                    for table in (shard, block)
                )
            )
            index = SortedLists(shard["vec_id"].to_numpy(), _to_matrix(shard, dim))
            for start in range(0, len(block), QUERIES_PER_BATCH):
                batch = block.slice(start, QUERIES_PER_BATCH)
                query_ids = batch["vec_id"].to_numpy()
                hits = index.top(query_ids, _to_matrix(batch, dim), k)
                has_score = hits.scores != NO_SCORE
                results.append(
                    np.stack(
                        [
                            query_ids.repeat(has_score.sum(axis=1)),
                            hits.ids[has_score],
                            hits.scores[has_score],
                        ]
                    )
                )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    cogrouped = _partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).cogroup(
        _partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    ranked = top_per_key(candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).toDF("vec_id", "vector")
    return typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _parts(df: DataFrame, components_per_task: int) -> int:
    num_components = df.agg(count("*") * (F.max(size("vector")) + 1)).first()[0]
    return math.ceil((num_components or 1) / components_per_task)


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    matrix = np.zeros((len(table), dim), np.int64)
    has_value = (
        np.arange(dim) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(table["vector"]).to_numpy()
    return matrix


def _partition_and_replicate(
    df: DataFrame,
    partition_column: str,
    num_partitions: int,
    replica_column: str,
    num_replicas: int,
) -> GroupedData:
    """Hash-partition the rows, spreading duplicate vectors too, and replicate them to every partition of the other side."""
    partitioned_df = df.withColumn(
        partition_column, pmod(F.hash("vec_id", "vector"), lit(num_partitions))
    )
    return partitioned_df.withColumn(
        replica_column, explode(sequence(lit(0), lit(num_replicas - 1)))
    ).groupBy("shard", "block")
