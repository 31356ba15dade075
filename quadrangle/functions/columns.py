"""Column expressions shared by the reports.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def default_username(first: str | Column, last: str | Column) -> Column:
    """Names run together and lower-cased, no separator and no trimming."""
    return F.lower(F.concat(col(first), col(last)))


def is_present(status: str | Column) -> Column:
    """A mark counts as present when its status is P in either case; never NULL."""
    return F.coalesce(F.upper(col(status)) == F.lit("P"), F.lit(False))


def dashboard_label(status: str | Column) -> Column:
    """Two-way label of the student dashboard: Present, else Absent (NULL too)."""
    return F.when(is_present(status), F.lit("Present")).otherwise(F.lit("Absent"))


# The report view spells the absent label this way; kept so results match it.
REPORT_ABSENT_LABEL = "Abscent"


def report_label(status: str | Column, absent_label: str = REPORT_ABSENT_LABEL) -> Column:
    """Three-way label of the attendance report: Present, absent label, or one space."""
    s = F.upper(col(status))
    return (F.when(s == "P", F.lit("Present"))
             .when(s == "A", F.lit(absent_label))
             .otherwise(F.lit(" ")))


def percentage(present: str | Column, total: str | Column) -> Column:
    """present / total as a percentage with two decimals, 0 when total is 0.

    The order of operations (divide, scale by 10^4, round half up, divide by
    100) is kept on purpose: 23/160 gives 14.37, where round(x, 2) on the
    percentage would give 14.38.
    """
    p, t = col(present).cast("double"), col(total).cast("double")
    raw = F.try_divide(p, t) * F.lit(100.0) * F.lit(100.0)
    return F.when(col(total) > 0, F.round(raw, 0) / F.lit(100.0)).otherwise(F.lit(0.0))


def band(pct: str | Column) -> Column:
    """Colour band of a rounded percentage: green from 90, orange from 75, else red."""
    p = col(pct)
    return F.when(p >= 90, F.lit("green")).when(p >= 75, F.lit("orange")).otherwise(F.lit("red"))


def month_start(as_of: str) -> Column:
    return F.trunc(F.lit(as_of).cast("date"), "month")


def in_month(date: str | Column, as_of: str) -> Column:
    """Whether ``date`` falls in the calendar month and year of ``as_of``.

    Written as a half-open date range rather than month()/year() so that the
    predicate pushes down to Parquet and prunes month partitions.
    """
    start = month_start(as_of)
    d = col(date)
    return (d >= start) & (d < F.add_months(start, 1))


def utc_wall_clock(ts: str | Column) -> Column:
    """The UTC wall-clock time of an instant, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col(ts).cast("timestamp_ntz"))


# Date display styles of the pages, as date_format patterns (English month names, UTC):
# dashboard profile dates, notification dates, short notification dates, attendance sheets.
DATE_STYLES = {
    "dashboard": "d MMM yyyy",
    "notification": "dd MMM yyyy",
    "notification_short": "d MMM",
    "sheet": "yyyy-MM-dd",
}
NOT_AVAILABLE = "Not available"


def display_date(value: str | Column, style: str, instant: bool = True) -> Column:
    """A date or instant as the pages print it; ``Not available`` when missing.

    Instants (timestamps) print their UTC calendar day; plain dates
    (``instant=False``) print as stored, whatever the session time zone.
    """
    v = utc_wall_clock(value) if instant else col(value)
    return F.coalesce(F.date_format(v, DATE_STYLES[style]), F.lit(NOT_AVAILABLE))


def day_text(ts: str | Column) -> Column:
    """Padded day, short English month and year, e.g. ``05 Aug 2024``."""
    return display_date(ts, "notification")


def short_day_text(ts: str | Column) -> Column:
    """Unpadded day and short month, e.g. ``5 Aug``."""
    return display_date(ts, "notification_short")


def text_fallback(c: str | Column, default: str) -> Column:
    """``default`` when the text is NULL or empty, else the text as stored."""
    return F.coalesce(F.nullif(col(c), F.lit("")), F.lit(default))


def unread_badge(count: str | Column) -> Column:
    """Badge text: NULL at zero, the number up to nine, then ``9+``."""
    n = col(count)
    return (F.when(n <= 0, F.lit(None).cast("string"))
             .when(n <= 9, n.cast("string"))
             .otherwise(F.lit("9+")))


def personal_target(user_id: str | Column) -> Column:
    """The personal room and notification target of an account."""
    return F.concat(F.lit("user_"), col(user_id).cast("string"))


def leave_decision_title(decision: str | Column) -> Column:
    return F.concat(F.lit("Leave Request "), col(decision))


def leave_decision_message(first_name: str | Column, decision: str | Column) -> Column:
    """Greeting that prints a NULL name as ``null``, as a template string would."""
    return F.format_string("Hi %s, your leave request has been %s by the admin.",
                           col(first_name), F.lower(col(decision)))


def leave_decision_target(user_id: str | Column) -> Column:
    return F.format_string("user_%s", col(user_id))
