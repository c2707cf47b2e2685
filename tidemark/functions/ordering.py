"""Order-dependent numbering without funnelling rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single
partition. These helpers instead range-partition the rows on the ordering
columns (which splits even a single hot key across tasks), number rows inside
each partition, and add the row count of all earlier partitions. Only one
small row per partition is exchanged for the offsets, so the broadcast is
bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_global_index(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "_index",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a dense 1-based position in ``order`` (which should be unique).

    The range-partitioned, locally numbered rows are read twice (for the
    per-partition counts and for the numbering itself). Range boundaries come
    from sampling, and the order in which shuffled input arrives is not fixed,
    so the tagged rows are written once with a reliable checkpoint to the
    shared checkpoint folder; both reads then see the same partitions, and
    the lineage is cut, so a lost executor does not re-draw the boundaries.
    """
    from ..context import shared_root

    shared_root(df.sparkSession)
    n = _partitions(df, num_partitions)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_mid", "_part", "_offset")
    )


def with_running_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    name: str,
    block_width: int = 1 << 20,
) -> DataFrame:
    """Add the running maximum of ``value_col`` in ascending ``order_col``.

    ``order_col`` must be a unique integer key. Rows are grouped in blocks of
    ``block_width`` consecutive key values, so no block holds more than that
    many rows whatever the skew of other columns. Each block's maximum goes
    into a per-block prefix maximum (one row per block), which is joined back.
    """
    block = F.floor(F.col(order_col) / F.lit(block_width))
    blocked = df.withColumn("_block", block)
    within = blocked.withColumn(
        "_run",
        F.max(value_col).over(
            Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    per_block = blocked.groupBy("_block").agg(F.max(value_col).alias("_bmax"))
    prefix = per_block.select(
        "_block",
        F.max("_bmax").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    return (
        within.join(prefix, "_block")
        .withColumn(name, F.greatest(F.col("_run"), F.col("_before")))
        .drop("_block", "_run", "_before")
    )


def with_running_sum(
    df: DataFrame,
    order_col: str,
    value_col: str,
    name: str,
    block_width: int = 1 << 20,
) -> DataFrame:
    """Add the running sum of ``value_col`` in ascending ``order_col``.

    ``order_col`` must be a unique integer key. As for the running maximum,
    sums run inside blocks of ``block_width`` consecutive key values, and each
    block adds the total of all earlier blocks (one row per block).
    """
    block = F.floor(F.col(order_col) / F.lit(block_width))
    blocked = df.withColumn("_block", block)
    within = blocked.withColumn(
        "_in_block",
        F.sum(value_col).over(Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)),
    )
    per_block = blocked.groupBy("_block").agg(F.sum(value_col).alias("_btotal"))
    prefix = per_block.select(
        "_block",
        F.coalesce(
            F.sum("_btotal").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    return (
        within.join(prefix, "_block")
        .withColumn(name, F.col("_in_block") + F.col("_before"))
        .drop("_block", "_in_block", "_before")
    )
