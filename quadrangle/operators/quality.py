"""Data-quality audits: the constraints the schema declares, checked table-wide.

Nothing enforces keys in the stored files, so these jobs find repeated
keys, dangling references, broken column rules and rows that still block a
delete.  Each is a union of small aggregates or anti-joins, one per rule,
so the work is a handful of scans with map-side aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle import schema

# (table, column) pairs declared unique, besides each table's first column.
UNIQUE_COLUMNS = (("users", "username"), ("faculty", "email"), ("faculty", "phone"),
                  ("students", "email"), ("students", "phone"))
# Compared ignoring case and trailing spaces.
CASELESS_COLUMNS = ("username", "email")

# Declared references: (child table, column, parent table, parent column).
FOREIGN_KEYS = (
    ("faculty", "dept_id", "department", "dept_id"),
    ("students", "dept_id", "department", "dept_id"),
    ("courses", "dept_id", "department", "dept_id"),
    ("faculty", "user_id", "users", "user_id"),
    ("students", "user_id", "users", "user_id"),
    ("department", "hod_id", "faculty", "faculty_id"),
    ("teaches", "faculty_id", "faculty", "faculty_id"),
    ("faculty_leave", "faculty_id", "faculty", "faculty_id"),
    ("enrollments", "student_id", "students", "student_id"),
    ("attendance", "student_id", "students", "student_id"),
    ("enrollments", "course_id", "courses", "course_id"),
    ("teaches", "course_id", "courses", "course_id"),
    ("attendance", "course_id", "courses", "course_id"),
)

# What blocks a delete: parent (table, key) -> referring (table, column).
DELETE_BLOCKERS = (
    ("students", "student_id", "enrollments", "student_id"),
    ("students", "student_id", "attendance", "student_id"),
    ("faculty", "faculty_id", "teaches", "faculty_id"),
    ("faculty", "faculty_id", "faculty_leave", "faculty_id"),
    ("faculty", "faculty_id", "department", "hod_id"),
    ("courses", "course_id", "enrollments", "course_id"),
    ("courses", "course_id", "teaches", "course_id"),
    ("courses", "course_id", "attendance", "course_id"),
    ("department", "dept_id", "faculty", "dept_id"),
    ("department", "dept_id", "students", "dept_id"),
    ("department", "dept_id", "courses", "dept_id"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _first_col(table: str) -> str:
    return schema.TABLES[table].fieldNames()[0]


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of key and unique columns held by two or more rows; NULLs never collide."""
    checks = [(t, _first_col(t)) for t in schema.RECORD_TABLES] + list(UNIQUE_COLUMNS)
    parts = []
    for table, column in checks:
        c = F.col(column)
        # Group on the native key (8-byte ids, not their text); only repeats are cast.
        value = F.lower(F.rtrim(c)) if column in CASELESS_COLUMNS else c
        parts.append(tables[table].select(value.alias("value")).where(F.col("value").isNotNull())
                     .groupBy("value").agg(F.count(F.lit(1)).alias("count"))
                     .where(F.col("count") > 1)
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             F.col("value").cast("string").alias("value"), "count"))
    return _union(parts)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL references that name no parent row, over every declared relation."""
    parts = []
    for child, column, parent, parent_col in FOREIGN_KEYS:
        parents = tables[parent].select(F.col(parent_col).alias(column)).distinct()
        rows = tables[child].select(F.col(_first_col(child)).cast("string").alias("child_key"),
                                    column).where(F.col(column).isNotNull())
        parts.append(rows.join(parents, column, "left_anti")
                     .select(F.lit(f"{child}.{column}").alias("relation"), "child_key",
                             F.col(column).cast("string").alias("value")))
    return _union(parts)


def column_rules(table: str, df: DataFrame) -> list[tuple[str, str, Column]]:
    """(column, rule, broken) for every declared rule of one table."""
    names = set(df.columns)
    rules = []
    for c in schema.REQUIRED.get(table, ()):
        rules.append((c, "required", F.col(c).isNull()))
    for c, limit in schema.MAX_LENGTH.items():
        if c in names:
            rules.append((c, "too_long", F.coalesce(F.length(c) > limit, F.lit(False))))
    if table == "attendance":
        rules.append(("status", "too_long",
                      F.coalesce(F.length("status") > schema.ATTENDANCE_STATUS_LENGTH,
                                 F.lit(False))))
    if table == "faculty_leave":
        rules.append(("status", "bad_value", F.col("status").isNotNull()
                      & ~F.col("status").isin(*schema.LEAVE_STATUSES)))
    return rules


def broken_rules(table: str, df: DataFrame) -> DataFrame:
    """(row_key, column_name, rule) for every broken rule of every row of one table."""
    rules = column_rules(table, df)
    checks = F.array(*[F.when(broken, F.struct(F.lit(c).alias("column_name"),
                                               F.lit(r).alias("rule")))
                       for c, r, broken in rules])
    return (df.select(F.col(_first_col(table)).cast("string").alias("row_key"),
                      F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("b"))
            .select("row_key", "b.column_name", "b.rule"))


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [broken_rules(t, tables[t]).select(F.lit(t).alias("table_name"), "row_key",
                                              "column_name", "rule")
             for t in schema.RECORD_TABLES]
    return _union(parts)


def row_is_valid(table: str, df: DataFrame) -> Column:
    """True when a row breaks none of its table's declared rules."""
    rules = column_rules(table, df)
    return ~reduce(lambda a, b: a | b, [broken for _, _, broken in rules], F.lit(False))


def check_delete_blockers(tables: dict[str, DataFrame]) -> DataFrame:
    """Per parent row and referring column, how many rows still refer to it.

    Children are counted per value first (a partial aggregate, so a hot
    course costs one row per task) and only then matched to parents.
    """
    parts = []
    for parent, key, child, column in DELETE_BLOCKERS:
        counts = (tables[child].where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias(key)).agg(F.count(F.lit(1)).alias("count")))
        parents = tables[parent].select(key).distinct()
        parts.append(parents.join(counts, key)
                     .select(F.lit(parent).alias("parent_table"),
                             F.col(key).cast("string").alias("parent_key"),
                             F.lit(f"{child}.{column}").alias("child"), "count"))
    return _union(parts)
