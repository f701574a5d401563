"""Store the target rows of many feeds in one Parquet table optimized for per-feed reads.

Most feeds are tiny, so partitioning by feed would create millions of small files. Instead, feeds are hashed into
a fixed number of buckets and sorted by feed ID within each file. Reading one feed scans a single partition and
skips the row groups of other feeds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.session import get_shuffle_partitions
from feedgate.sources.files import FileTarget

# The bucket count is also a partition column, so readers can discover it from the directory layout.
_BUCKET_COLUMNS = ("n_buckets", "bucket")


@dataclass(frozen=True)
class FeedTargets:
    folder: str

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the targets of all feeds. Rebalancing splits skewed buckets across multiple files."""
        bucketed_df = rows.withColumn(
            "n_buckets", F.lit(get_shuffle_partitions(rows.sparkSession))
        )
        bucketed_df = bucketed_df.withColumn("bucket", _bucket_id(F.col("feed_id")))
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            *_BUCKET_COLUMNS, "feed_id"
        )
        return FileTarget(
            self.folder, mode="overwrite", partition_by=_BUCKET_COLUMNS
        ).write(sorted_df)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the rows of all feeds. ``schema`` is required if the table may be empty."""
        return FileTarget(self.folder).read(spark, schema).drop(*_BUCKET_COLUMNS)

    def read_feed(self, spark: SparkSession, feed_id: int) -> DataFrame:
        """Read the rows of a single feed."""
        bucket_df = (
            FileTarget(self.folder)
            .read(spark)
            .filter(F.col("bucket") == _bucket_id(F.lit(feed_id)))
        )
        return bucket_df.filter(F.col("feed_id") == feed_id).drop(*_BUCKET_COLUMNS)


def _bucket_id(feed_id: Column) -> Column:
    return F.pmod(F.xxhash64(feed_id.cast("bigint")), F.col("n_buckets")).cast("int")
