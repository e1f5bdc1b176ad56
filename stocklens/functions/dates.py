"""Calendar helpers and lenient parsing of typed-in dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A due date typed as 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS', seconds optionally with
# up to six decimals (the ERP export writes microseconds).
DUE_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?: ([01]\d|2[0-3]):([0-5]\d):([0-5]\d(?:\.\d{1,6})?))?$"


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(ts.cast("date"), "MM")


def month_of(df) -> Column:
    """The month column of a demand frame: ``month`` when present, else from ``moved_at``."""
    return F.col("month") if "month" in df.columns else month_start(F.col("moved_at"))


def timestamp_literal(value: dt.datetime | dt.date) -> Column:
    """A time-zone-free timestamp literal; comparing with it reaches the Parquet scan."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def parse_due_date(text: Column) -> Column:
    """The text as a timestamp when it is a real date (and time) in ISO form, else NULL.

    Surrounding spaces are ignored; impossible dates such as 2024-02-30 give NULL.
    """
    trimmed = F.trim(F.collate(text, "UTF8_BINARY"))  # patterns need binary text

    def part(i: int) -> Column:
        return F.regexp_extract(trimmed, DUE_DATE_PATTERN, i)

    def time_part(i: int, kind: str) -> Column:
        return F.coalesce(F.nullif(part(i), F.lit("")), F.lit("0")).cast(kind)

    parsed = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        time_part(4, "int"), time_part(5, "int"), time_part(6, "decimal(8,6)"),
    )
    return F.when(trimmed.rlike(DUE_DATE_PATTERN), parsed)


def previous_month(as_of: dt.date, wrap_year: bool) -> dt.date | None:
    """Start of the month before ``as_of``'s; None in January unless the year wraps."""
    if as_of.month > 1:
        return dt.date(as_of.year, as_of.month - 1, 1)
    return dt.date(as_of.year - 1, 12, 1) if wrap_year else None
