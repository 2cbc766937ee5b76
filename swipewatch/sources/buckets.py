"""A partitioned output table with dynamic partition overwrite semantics."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from swipewatch.session import create_small_dataframe
from swipewatch.sources import files
from swipewatch.sources.manifest import Manifest


def _parse_bucket_value(folder_name: str) -> str:
    """Parse the bucket value from a Spark partition folder name."""
    value = unquote(folder_name.partition("=")[2])
    return "" if value == "__HIVE_DEFAULT_PARTITION__" else value


class BucketedTable:
    """A table partitioned by a string column, where a write replaces whole partitions (buckets).

    Each bucket folder has one subfolder per load that wrote to it; the manifest points to the active one.
    """

    def __init__(self, spark: SparkSession, path: str, bucket: str):
        self.spark = spark
        self.path = path
        self.bucket = bucket
        self._manifest = Manifest(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._manifest.read())

    def read(self) -> DataFrame:
        """Read the current rows. Filtering on the bucket column enables partition pruning."""
        manifest = self._manifest.read()
        if not manifest:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        folders = [
            f"{self.path}/{bucket}/{load}"
            for bucket, load in manifest["buckets"].items()
        ]
        if not folders:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        # Spark reads an empty-string partition value back as null.
        return df.fillna({self.bucket: ""}).select(*schema.names)

    def replace_buckets(
        self,
        df: DataFrame,
        sort_columns: Sequence[Column],
        emptying: Sequence[str] = (),
    ) -> None:
        """Overwrite the buckets present in ``df`` or listed in ``emptying``. Large buckets span multiple files."""
        load_id = f"id-{files.unique_name()}"
        partitioned_df = df.withColumn("load", lit(load_id)).repartitionByRange(
            self.bucket, *sort_columns
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            self.bucket, "load", *sort_columns
        )
        sorted_df.write.parquet(
            self.path, mode="append", partitionBy=[self.bucket, "load"]
        )
        written = dict(
            path.split("/")[-2:]
            for path in files.glob(self.spark, f"{self.path}/*/load={load_id}")
        )

        def build_manifest_update(manifest: dict) -> dict:
            retained = {
                name: load
                for name, load in manifest.get("buckets", {}).items()
                if _parse_bucket_value(name) not in emptying
            }
            return {"schema": df.schema.jsonValue(), "buckets": retained | written}

        self._manifest.amend(build_manifest_update)

    def unused_folders(self) -> list[str]:
        """List folders of superseded and uncommitted loads. They can be deleted once no running job uses them."""
        active_loads = self._manifest.read().get("buckets", {}).items()
        folders = files.glob(self.spark, f"{self.path}/*/load=*")
        return [
            folder
            for folder in folders
            if tuple(folder.split("/")[-2:]) not in active_loads
        ]
