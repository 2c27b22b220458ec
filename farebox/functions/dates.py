"""Calendar expressions shared by the fact, the date dimension and the queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(ts: Column | str) -> Column:
    """The calendar date of ``ts`` as the integer yyyymmdd, such as 20250115; NULL stays NULL.

    Computed arithmetically, which equals ``date_format(ts, 'yyyyMMdd')`` cast to int
    but stays inside generated code.
    """
    d = F.to_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(key: Column | str) -> Column:
    """The calendar date of an integer yyyymmdd; NULL stays NULL."""
    key = F.col(key) if isinstance(key, str) else key
    return F.make_date((key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100)


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Day, month and year of the calendar date of ``ts``, as int columns by name."""
    d = F.to_date(ts)
    return {
        "day": F.dayofmonth(d).cast("int"),
        "month": F.month(d).cast("int"),
        "year": F.year(d).cast("int"),
    }


def weekday_name(ts: Column | str) -> Column:
    """English three-letter day name: Mon, Tue, Wed, Thu, Fri, Sat or Sun."""
    return F.date_format(F.to_date(ts), "E")


def is_weekend(ts: Column | str) -> Column:
    """True for Saturday and Sunday (``dayofweek`` numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(ts).isin(1, 7)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end`` as a double; seconds count as fractions."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60_000_000.0)
