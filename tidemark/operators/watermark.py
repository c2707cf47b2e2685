"""High-water marks of timestamp columns.

Each mark is one global aggregate: every partition sends one partial row, so
the cost is a scan of the timestamp columns only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _greatest(cols: Sequence[Column]) -> Column:
    return cols[0] if len(cols) == 1 else F.greatest(*cols)


def high_water_col(ts_cols: Sequence[str]) -> Column:
    """Aggregate: the largest value of any listed column, NULLs skipped."""
    cols = list(dict.fromkeys(ts_cols))
    if not cols:
        raise ValueError("no timestamp columns given")
    return _greatest([F.max(c) for c in cols])


def high_water(df: DataFrame, ts_cols: Sequence[str]) -> DataFrame:
    """One row: the maximum over any number of timestamp columns; NULL for empty input."""
    return df.agg(high_water_col(ts_cols).alias("high_water"))


def high_water_value(df: DataFrame, ts_cols: Sequence[str]) -> dt.datetime | None:
    return high_water(df, ts_cols).first()["high_water"]


def audit_columns(df: DataFrame, created: str = "created_on", modified: str = "modified_on") -> list[str]:
    """The audit columns present: created alone when there is no modified column."""
    cols = [created]
    if modified in df.columns:
        cols.append(modified)
    return cols


def high_water_audit(df: DataFrame, created: str = "created_on", modified: str = "modified_on") -> DataFrame:
    """The later of max(created) and max(modified), skipping NULLs."""
    return high_water(df, audit_columns(df, created, modified))
