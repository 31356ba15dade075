"""Running totals inside groups that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets of one group; each is ordered by its own task.
BUCKETS = 256


def with_running_total(rows: DataFrame, group: Column, key: Column, size: Column,
                       name: str, buckets: int = BUCKETS) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows of the same group that come before.

    Rows of a group are ordered by a hash of ``key`` into buckets and by
    ``key`` within a bucket.  Bucket sums are added up first, so no task
    orders more than one bucket, and a group with a third of all rows is
    spread over ``buckets`` of them.  ``key`` should be unique in a group;
    rows that share it are ordered arbitrarily.  A null group is a group.
    The input is read twice and must be deterministic.
    """
    keyed = rows.select(F.struct("*").alias("row"), group.alias("group"), key.alias("key"),
                        size.cast("long").alias("size"),
                        F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket"))
    sums = keyed.groupBy("group", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = Window.partitionBy("group").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sums.select(F.col("group").alias("of_group"), F.col("bucket").alias("of_bucket"),
                         F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("group", "bucket").orderBy("key").rowsBetween(
        Window.unboundedPreceding, -1)
    return (keyed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(starts, F.col("group").eqNullSafe(F.col("of_group"))
                  & (F.col("bucket") == F.col("of_bucket")))
            .select("row.*", (F.col("start") + F.col("inside")).alias(name)))
