"""Bulk loading of the record tables with their declared schemas and rules.

Rows that break a declared rule (a NULL required column, text longer than
declared, a leave status outside its set) are quarantined with their table,
key and rules; every other row is loaded unchanged.  Attendance is written
partitioned by year and month of its date so month reports prune to one
partition.  The output folder ``<out_dir>/tables`` is itself a table folder
that every job can read.  Each output is written in overwrite mode, and Spark commits a
write job as a whole, so rerunning after a stop leaves exactly one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrangle import schema
from quadrangle.operators import quality as Q
from quadrangle.sources.tables import Tables, table_path, write_table


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows read, loaded and rejected, in one pass over each table."""
    parts = []
    for name in schema.RECORD_TABLES:
        df = tables[name]
        ok = Q.row_is_valid(name, df)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_read"),
                            F.count_if(ok).alias("rows_loaded"),
                            F.count_if(~ok).alias("rows_rejected"))
                     .select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded",
                             "rows_rejected"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_columns(name: str, df: DataFrame) -> tuple[DataFrame, list[str] | None]:
    if name == "attendance":
        return (df.withColumn("year", F.year("attd_date")).withColumn("month", F.month("attd_date")),
                ["year", "month"])
    return df, None


def load_tables(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Validate and store every record table under ``out_dir``; returns the report."""
    t = Tables(spark, source_dir)
    tables = {n: t[n] for n in schema.RECORD_TABLES}
    for name, df in tables.items():
        ok = Q.row_is_valid(name, df)
        loaded, parts = partition_columns(name, df.where(ok))
        write_table(loaded, table_path(f"{out_dir}/tables", name), parts)
        rejected = (Q.broken_rules(name, df)
                    .groupBy("row_key").agg(F.sort_array(F.collect_set(
                        F.concat_ws(":", "column_name", "rule"))).alias("rules"))
                    .select(F.lit(name).alias("table_name"), "row_key", "rules"))
        write_table(rejected, f"{out_dir}/quarantine/{name}")
    return load_report(tables)
