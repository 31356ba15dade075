"""Reading and writing the stored record tables.

Tables are Parquet, one folder or file per table under a base path, read
with their declared schema so a drifted file fails loudly instead of
silently changing types.  Column pruning and filters reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle import schema

COMMIT_MARKER = "_COMMITTED"


#: A batch that only adds rows to a table stores these alone, under the table's name with this ending.
ADDED = ".added"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whichever file system it lies."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored table with its declared schema.

    A table stored partitioned (attendance by ``year`` and ``month``, as the
    loader writes it) also carries its partition columns, so filters on them
    prune whole folders.
    """
    return spark.read.schema(schema.TABLES[name.removesuffix(ADDED)]).parquet(table_path(base_dir, name))


def find_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """As ``read_table``, or None where the folder doesn't hold the table."""
    try:
        return read_table(spark, base_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return None


class Tables:
    """Lazy accessor: ``Tables(spark, base)["attendance"]`` or ``.attendance``.

    ``overlays`` are folders written by later batches (newest last); a table
    found in one of them replaces the older one, and rows that it adds to a
    table join those stored before.  A folder without
    a commit marker is a batch that stopped between its tables: it is passed
    over, so either all of a batch's tables are seen or none.  ``base_dir``
    may also be a list of the folder and its overlays.
    """

    def __init__(self, spark: SparkSession, base_dir: str | list[str], *overlays: str):
        if not isinstance(base_dir, str):
            base_dir, *overlays = *base_dir, *overlays
        self.spark = spark
        self.base_dir = base_dir
        self.overlays = [f for f in overlays if is_folder(spark, f"{f}/{COMMIT_MARKER}")]

    def __getitem__(self, name: str) -> DataFrame:
        added: list[DataFrame] = []
        whole = None
        for folder in reversed(self.overlays):
            whole = find_table(self.spark, folder, name)
            if whole is not None:
                break
            rows = find_table(self.spark, folder, name + ADDED)
            added += [rows] if rows is not None else []
        if whole is None:
            whole = read_table(self.spark, self.base_dir, name)
        # Partition columns stay only if every part has them.
        columns = [c for c in whole.columns if all(c in rows.columns for rows in added)]
        return reduce(DataFrame.union, (rows.select(*columns) for rows in added), whole.select(*columns))

    def __getattr__(self, name: str) -> DataFrame:
        if name in schema.TABLES:
            return self[name]
        raise AttributeError(name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write one table as Parquet.

    Overwrite mode plus Spark's job-level commit means a rerun after a stop
    replaces any earlier attempt: readers see the old output or the whole
    new one, never a mix or a duplicate.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def commit_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write a batch's new tables together under ``out_dir``.

    Tables land as ``<out_dir>/<name>.parquet``, so ``out_dir`` is a table
    folder the next job can read.  Each table is written in overwrite mode,
    and the commit marker goes last:
    a reader that finds the marker sees every table of the batch, one that
    does not ignores the folder.  Rerunning rewrites the same content.
    """
    for name, df in tables.items():
        partition_by = None
        if name.removesuffix(ADDED) == "attendance":
            df = df.withColumn("year", F.year("attd_date")).withColumn("month",
                                                                      F.month("attd_date"))
            partition_by = ["year", "month"]
        write_table(df, table_path(out_dir, name), partition_by)
    mark_committed(spark, tables, out_dir)


def mark_committed(spark: SparkSession, tables: Iterable[str], out_dir: str) -> None:
    """From now on, readers of ``out_dir`` see its tables."""
    (spark.createDataFrame([(",".join(sorted(tables)),)], "tables string")
     .coalesce(1).write.mode("overwrite").text(f"{out_dir}/{COMMIT_MARKER}"))
