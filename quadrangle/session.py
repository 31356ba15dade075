"""Session settings and shared-storage helpers.

``build_session`` returns a session tuned for these jobs: adaptive query
execution with skew-join splitting (attendance and enrollments are dominated
by one first-year course), UTC session time, and Arrow for the few Pandas
steps.  Jobs never create their own session; they take the caller's.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "quadrangle",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts, streaming checkpoints and staged writes all live below it,
    so they survive the loss of any executor.  The setting must be present.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession, otherwise: int) -> int:
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return otherwise


def salt_buckets(df: DataFrame, upper: int) -> int:
    """How many ways to split a hot key: ``upper``, but never more than shuffle partitions."""
    return max(1, min(upper, shuffle_partitions(df.sparkSession, upper)))


def expanding_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                   how: str = "inner") -> DataFrame:
    """Join small inputs whose result is far larger than both, on structs that may hold nulls.

    Adaptive execution sizes tasks by what they read and would leave the whole
    result to one or two, so both sides are dealt to a fixed number of tasks.
    """
    parts = shuffle_partitions(left.sparkSession, 200)
    return (left.withColumn("_key", left_key).repartition(parts, "_key")
            .join(right.withColumn("_key", right_key).repartition(parts, "_key"), "_key", how).drop("_key"))
