"""Key checks: does a proposed replication key identify rows uniquely?"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import any_null


def check_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct key tuples (NULL counts as a value), key tuples
    held by several rows, rows with a NULL key part, and uniqueness.

    A grouped count per key (partial aggregation, so a hot key costs one row
    per task) followed by a global aggregate of one partial row per partition.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null(keys))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long").alias("null_key_rows"),
    ).withColumn("is_unique", (F.col("duplicated_keys") == 0) & (F.col("null_key_rows") == 0))


def approx_check_keys(df: DataFrame, keys: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Exact row count with a HyperLogLog++ estimate of distinct key tuples.

    One pass, no shuffle of rows: each task sends a fixed-size sketch. A NULL
    key part is encoded so that it counts as a value of its own.
    """
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys]
    tuple_key = parts[0] if len(parts) == 1 else F.concat_ws("\u0001", *parts)
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(tuple_key, rsd).cast("double").alias("est_distinct_keys"),
    ).withColumn("likely_unique", F.col("est_distinct_keys") >= F.lit(0.97) * F.col("row_count"))


def _exact_text(df: DataFrame, column: str) -> Column:
    """A column's value as text that differs whenever the value does."""
    return F.hex(column) if dict(df.dtypes)[column] == "binary" else F.col(column).cast("string")


def discover_keys(df: DataFrame, scratch_dir: str, widest: int = 3, probe: int = 5000) -> list[tuple[str, ...]]:
    """All smallest sets of up to ``widest`` columns that tell every two different rows apart and are never NULL.

    The distinct rows are written to ``scratch_dir`` once, so that later steps read
    single columns. One job then looks at all sets together: for each, at every row
    whose values there hash into a slice of about ``probe`` rows, which shows whole groups of
    equal values. A repeat among them rules a set out. The few sets without one are
    checked over all rows, smallest first, so the result is exact whatever ``probe`` is.
    """
    df.distinct().write.parquet(scratch_dir)
    rows = df.sparkSession.read.parquet(scratch_dir)
    counts = rows.agg(F.count(F.lit(1)), *[F.count(c) for c in rows.columns]).first()
    filled = [c for c, n in zip(rows.columns, counts[1:], strict=True) if n == counts[0]]
    sets = [s for size in range(1, widest + 1) for s in combinations(filled, size)]
    slices = max(1, counts[0] // probe)
    looks = [
        F.when(F.pmod(F.xxhash64(*s), F.lit(slices)) == 0, F.struct(F.lit(i).alias("set"), F.array(*[_exact_text(rows, c) for c in s]).alias("values")))
        for i, s in enumerate(sets)
    ]
    repeated = set()
    if sets:
        seen = rows.select(F.explode(F.array_compact(F.array(*looks))).alias("look")).groupBy("look.set", "look.values").count()
        repeated = {r[0] for r in seen.where("count > 1").select("set").distinct().collect()}
    keys: list[tuple[str, ...]] = []
    for s in (s for i, s in enumerate(sets) if i not in repeated):
        if not any(set(k) <= set(s) for k in keys) and rows.groupBy(*s).count().where("count > 1").isEmpty():
            keys.append(s)
    return keys
