"""Loading record tables delivered as raw text: CSV with a header, or one JSON object per line.

Every column is read as text first and then read as its declared type, so a
value that doesn't fit is reported as the file gives it and costs no other row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadrangle import schema
from quadrangle.sources.tables import table_path, write_table

#: CSV as exchanged between programs: quotes doubled, nothing trimmed; nothing at all means null and
#: a pair of quotes empty text.
CSV = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
       "ignoreTrailingWhiteSpace": "false"}

#: Stands for a pair of quotes until reading is done, as Spark would take it for null.
EMPTY = "\x00empty\x00"

#: How a value of each type is written.
FORMS = {T.LongType: r"^-?[0-9]+$", T.IntegerType: r"^-?[0-9]+$", T.BooleanType: r"^(true|false)$",
         T.DateType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
         T.TimestampType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z$"}


def as_text(fields: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(field.name, T.StringType()) for field in fields])


def read_raw(spark: SparkSession, path: str, fields: T.StructType, kind: str) -> DataFrame:
    """All columns as text.  A quoted CSV value may hold line breaks, so a CSV file is one task's work."""
    if kind == "json":
        return spark.read.schema(as_text(fields)).json(path)
    rows = spark.read.schema(as_text(fields)).options(**CSV, multiLine="true", emptyValue=EMPTY).csv(path)
    return rows.select(*(F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)).alias(c) for c in rows.columns))


def typed(field: T.StructField) -> Column:
    """The text as the field's type; null where it isn't written as one or names no such value."""
    text = F.col(field.name)
    form = FORMS.get(type(field.dataType))
    return text if form is None else F.when(text.rlike(form), text.try_cast(field.dataType))


@dataclass
class TextImport:
    loaded: DataFrame     # rows whose every value fits, typed
    refused: DataFrame    # all other rows, as text
    bad_values: DataFrame


def bad_values(rows: DataFrame, name: str) -> DataFrame:
    """Each value of a table's text rows that can't be read as its column's type."""
    found = [F.when(F.col(field.name).isNotNull() & typed(field).isNull(),
                    F.struct(F.lit(field.name).alias("column_name"), F.col(field.name).alias("raw_text")))
             for field in schema.TABLES[name]]
    return rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("row_key"),
                       F.inline(F.filter(F.array(*found), lambda x: x.isNotNull())))


def import_table(spark: SparkSession, path: str, name: str, kind: str = "csv") -> TextImport:
    """Read one table's text files under ``path``, ``kind`` being csv or json.

    ``bad_values`` has a row for each value that can't be read as its column's
    type: the row's first column, the column's name and the whole value as text.
    """
    fields = schema.TABLES[name]
    # Made by a one-row generator, so that each value is converted once and not in every condition again.
    values = F.inline(F.array(F.struct(F.struct(*(typed(field).alias(field.name) for field in fields)).alias("_typed"))))
    checked = read_raw(spark, path, fields, kind).select("*", values)
    fits = reduce(Column.__and__, (F.col(field.name).isNull() | F.col(f"_typed.{field.name}").isNotNull()
                                   for field in fields))
    refused = checked.where(~fits).drop("_typed")
    return TextImport(checked.where(fits).select("_typed.*"), refused, bad_values(refused, name))


def import_text_files(spark: SparkSession, source_dir: str, kinds: dict[str, str], out_dir: str) -> DataFrame:
    """Load the tables in ``kinds`` from ``<source_dir>/<table>`` and return all bad values.

    Typed rows go to the table folder ``<out_dir>/tables``, refused ones as
    text to ``<out_dir>/refused``, where the bad values are read from.  A
    rerun replaces both.
    """
    reports = []
    for name, kind in kinds.items():
        found = import_table(spark, f"{source_dir}/{name}", name, kind)
        refused = table_path(f"{out_dir}/refused", name)
        write_table(found.loaded, table_path(f"{out_dir}/tables", name))
        write_table(found.refused, refused)
        reports.append(bad_values(spark.read.schema(as_text(schema.TABLES[name])).parquet(refused), name))
    return reduce(DataFrame.unionByName, reports)
