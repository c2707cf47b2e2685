"""Cursor text and timestamp literals.

Cursors are stored as text with seven fraction digits and a literal ``T``,
``yyyy-MM-ddTHH:mm:ss.fffffff``. Spark keeps microseconds, so the seventh
digit is always 0. Source timestamps are ``timestamp_ntz``; every expression
here works on the wall-clock fields and is independent of the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def cursor_text(col: str | Column) -> Column:
    """Format a timestamp_ntz column as seven-digit ISO cursor text."""
    c = F.col(col) if isinstance(col, str) else col
    s = c.cast("timestamp_ntz").cast("string")
    frac = F.when(F.length(s) > 19, F.substring(s, 21, 6)).otherwise(F.lit(""))
    return F.when(
        c.isNotNull(),
        F.concat(F.regexp_replace(F.substring(s, 1, 19), " ", "T"), F.lit("."), F.rpad(frac, 6, "0"), F.lit("0")),
    )


def hour_start(col: str | Column) -> Column:
    """Truncate a timestamp_ntz to the hour, without any zone conversion."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def month_start(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def parse_cursor(text: str | None) -> dt.datetime | None:
    """Parse stored cursor text; empty text and the text 'None' mean no cursor."""
    if text is None:
        return None
    t = str(text).strip()
    if not t or t.lower() in ("none", "null", "nan"):
        return None
    t = t.replace(" ", "T")
    if "." in t:
        head, frac = t.split(".", 1)
        t = f"{head}.{(frac + '000000')[:6]}"
    return dt.datetime.fromisoformat(t)


def format_cursor(value: dt.datetime | None) -> str | None:
    if value is None:
        return None
    return value.strftime("%Y-%m-%dT%H:%M:%S.") + f"{value.microsecond:06d}0"


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp_ntz literal."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    else:
        value = str(value).replace("T", " ")
        if "." in value:
            head, frac = value.split(".", 1)
            value = f"{head}.{frac[:6]}"
    return F.lit(value).cast("timestamp_ntz")
