"""quadrangle: academic-records analytics on Spark.

Reports, attendance maths, guarded batch writes, data-quality audits and
notification routing over the college record tables (users, department,
faculty, students, courses, enrollments, teaches, attendance, faculty_leave,
notifications) plus the raw web request log and socket events.

Every operator is a function from DataFrames to DataFrames built from
Spark's own expressions, so Catalyst plans, prunes and pushes down as usual.
The ``jobs`` package binds operators to a folder of Parquet tables.
"""

__all__ = ["schema", "session"]
