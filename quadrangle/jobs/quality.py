"""Data-quality audit and load jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrangle import schema
from quadrangle.operators import quality as Q
from quadrangle.sources import loader
from quadrangle.sources.tables import Tables


def _record_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, base_dir)
    return {n: t[n] for n in schema.RECORD_TABLES}


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.check_unique(_record_tables(spark, base_dir))


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.check_foreign_keys(_record_tables(spark, base_dir))


def check_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.check_columns(_record_tables(spark, base_dir))


def check_delete_blockers(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.check_delete_blockers(_record_tables(spark, base_dir))


def load_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-table load report (rows read, loaded, rejected) without writing."""
    return loader.load_report(_record_tables(spark, base_dir))


def run_load_tables(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Validate and store every record table under ``out_dir``; returns the report."""
    return loader.load_tables(spark, base_dir, out_dir)
