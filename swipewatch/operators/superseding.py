"""Filter superseded rows out of Parquet scans without shuffling the row data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    expr,
    floor,
    isnull,
    substring,
)

from swipewatch.operators.joins import join_smaller
from swipewatch.operators.picks import digest
from swipewatch.sources.scratch import materialize

BLOCK_ROWS = 4096


def drop_superseded(
    scan: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a Parquet ``scan`` whose key is not in ``updates``. Key comparison is null-safe.

    Only key digests are joined. The matching row positions are joined back to the scan as a bitmap, one bit per row.
    """
    row_index = col("_metadata.row_index")
    key_digest = digest(keys).alias("_key")
    block_keys = ["_file", "_block"]
    rows = scan.withColumns(
        {
            "_file": col("_metadata.file_path"),
            "_block": floor(row_index / BLOCK_ROWS),
            "_bit": row_index % BLOCK_ROWS,
        }
    )
    matches = rows.select(key_digest, *block_keys, "_bit").join(
        updates.select(key_digest).hint("merge"), "_key"
    )
    bitmap = substring(bitmap_construct_agg("_bit"), 1, BLOCK_ROWS // 8).alias(
        "_bitmap"
    )
    joined = join_smaller(
        rows, materialize(matches.groupBy(*block_keys).agg(bitmap)), block_keys, "left"
    )
    superseded_bit = expr(
        "getbit(int(conv(hex(substring(_bitmap, int(_bit div 8) + 1, 1)), 16, 10)), int(_bit % 8))"
    )
    return joined.filter(isnull("_bitmap") | (superseded_bit == 0)).select(
        *scan.columns
    )
