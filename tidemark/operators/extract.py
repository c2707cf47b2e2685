"""Filters and markers of a timestamp-based extract."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.markers import INSERT, MARKER, UPDATE
from ..functions.timefmt import ntz


def passes_cursor(
    ts_cols: Sequence[str],
    cursor: str | dt.datetime | None = None,
    inclusive: bool = False,
    upto: str | dt.datetime | None = None,
) -> Column:
    """True where any timestamp column lies after the cursor and at or before ``upto``.

    Kept as an OR of plain comparisons so the filter pushes down to Parquet
    and JDBC scans. A NULL value never passes.
    """
    cond = None
    for c in dict.fromkeys(ts_cols):
        term = F.col(c).isNotNull()
        if cursor is not None:
            term = term & ((F.col(c) >= ntz(cursor)) if inclusive else (F.col(c) > ntz(cursor)))
        if upto is not None:
            term = term & (F.col(c) <= ntz(upto))
        cond = term if cond is None else (cond | term)
    if cond is None:
        raise ValueError("no timestamp columns given")
    return cond


def changed_since(
    df: DataFrame,
    ts_cols: Sequence[str],
    cursor: str | dt.datetime | None = None,
    inclusive: bool = False,
    upto: str | dt.datetime | None = None,
) -> DataFrame:
    """Rows whose timestamps pass the cursor (strict ``>`` or inclusive ``>=``),
    bounded above by the high-water mark taken before the extract."""
    if cursor is None and upto is None:
        return df
    return df.where(passes_cursor(ts_cols, cursor, inclusive, upto))


def mark_inserts(df: DataFrame) -> DataFrame:
    """Every row is an insert."""
    return df.withColumn(MARKER, F.lit(INSERT).cast("int"))


def mark_by_modified(df: DataFrame, modified_col: str = "modified_on") -> DataFrame:
    """Insert when the row was never modified, else update."""
    return df.withColumn(
        MARKER, F.when(F.col(modified_col).isNull(), F.lit(INSERT)).otherwise(F.lit(UPDATE)).cast("int")
    )


def mark_by_condition(df: DataFrame, condition: str) -> DataFrame:
    """Update where the user's predicate is true; insert where it is false or NULL."""
    return df.withColumn(MARKER, F.when(F.expr(condition), F.lit(UPDATE)).otherwise(F.lit(INSERT)).cast("int"))
