"""Ranges of an ordering from sampled splitters, with the exact totals of each."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sampled_splitters(df: DataFrame, position: str, weight: str, total: float, ranges: int, per_range: int = 32) -> list[float]:
    """Quantiles of ``position`` (a double) that cut the rows into up to ``ranges`` ranges of like weight.

    Rows are drawn in proportion to ``weight``, ``per_range`` for each range on
    average; the driver gets one splitter per range.
    """
    chance = F.col(weight) * (ranges * per_range / max(total, 1.0))
    uniform = F.pmod(F.xxhash64(F.lit(11), *df.columns), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = df.where(uniform < chance)
    steps = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    cuts = drawn.agg(F.percentile(position, steps)).first()[0] if ranges > 1 else None
    return [float("-inf"), *sorted(set(cuts or [])), float("inf")]


def with_range(df: DataFrame, position: str, splits: list[float], name: str = "_range") -> DataFrame:
    """Add the number of the range between two splitters that ``position`` lies in; equal positions share it."""
    if len(splits) == 2:
        return df.withColumn(name, F.lit(0))
    found = Bucketizer(splits=splits, inputCol=position, outputCol=name).transform(df)
    return found.withColumn(name, F.col(name).cast("int"))


def with_running_totals(df: DataFrame, group: list[str], order: list[str], sums: dict[str, str]) -> DataFrame:
    """Add, for each ``name: column`` of ``sums``, the column's total over all earlier rows.

    Rows are in order of ``group``, then of ``order``. Only the groups' own
    totals, one small row per group, are added up in one place.
    """
    totals = df.groupBy(*group).agg(*[F.sum(c).alias(f"_{n}") for n, c in sums.items()])
    earlier = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select(*group, *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in sums])
    inside = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    running = df.withColumns({n: F.coalesce(F.sum(c).over(inside), F.lit(0)) for n, c in sums.items()})
    joined = running.join(F.broadcast(base), group)
    return joined.withColumns({n: F.col(n) + F.col(f"_{n}") for n in sums}).drop(*[f"_{n}" for n in sums])
