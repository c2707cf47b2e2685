"""Change-log operators: positions, all changes, net changes, history, time travel.

A log row carries ``start_lsn`` (commit position), ``seqval`` (order within the
commit), ``operation`` (1 delete, 2 insert, 3 row before update, 4 row after
update) and the full row image. Positions compare as unsigned bytes, which is
how Spark orders BinaryType. Exported logs may repeat rows; rows equal in
(start_lsn, seqval, operation) are copies, so de-duplication hashes only
those three columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.markers import CHANGE_OPS, OP_DELETE, OP_INSERT, OP_UPDATE, OP_UPDATE_BEFORE, op_name
from ..functions.ordering import with_global_index
from ..functions.timefmt import ntz

LSN = "start_lsn"
SEQ = "seqval"
OP = "operation"
TIME = "commit_time"
ROW_ID = (LSN, SEQ, OP)


class LogCoverageError(RuntimeError):
    """The stored position is older than anything the log still holds."""


def distinct_log(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(list(ROW_ID))


def changes_only(log: DataFrame, distinct: bool = True) -> DataFrame:
    """Rows that are changes: insert, after-image of an update, delete.

    ``distinct=False`` skips de-duplication for callers whose aggregates are
    unchanged by repeated rows (first/last change per key), which saves a
    full shuffle of the log.
    """
    rows = distinct_log(log) if distinct else log
    return rows.where(F.col(OP).isin(*CHANGE_OPS))


def lsn_bounds(log: DataFrame) -> DataFrame:
    """Oldest and newest positions, distinct change count, and their commit times."""
    return distinct_log(log).agg(
        F.min(LSN).alias("min_lsn"),
        F.max(LSN).alias("max_lsn"),
        F.count(F.lit(1)).alias("changes"),
        F.min_by(TIME, F.col(LSN)).alias("first_commit"),
        F.max_by(TIME, F.col(LSN)).alias("last_commit"),
    )


def position_bounds(log: DataFrame):
    """(min, max) position of the log as Python bytes."""
    row = log.agg(F.min(LSN).alias("lo"), F.max(LSN).alias("hi")).first()
    return (None if row["lo"] is None else bytes(row["lo"])), (None if row["hi"] is None else bytes(row["hi"]))


def first_position_at_or_after(log: DataFrame, instant: str | dt.datetime) -> bytes | None:
    v = log.where(F.col(TIME) >= ntz(instant)).agg(F.min(LSN)).first()[0]
    return None if v is None else bytes(v)


def last_position_before(log: DataFrame, instant: str | dt.datetime) -> bytes | None:
    v = log.where(F.col(TIME) < ntz(instant)).agg(F.max(LSN)).first()[0]
    return None if v is None else bytes(v)


def positions_for_window(log: DataFrame, start: str | dt.datetime, end: str | dt.datetime):
    """Smallest and largest position committed in [start, end)."""
    row = (
        log.where((F.col(TIME) >= ntz(start)) & (F.col(TIME) < ntz(end)))
        .agg(F.min(LSN).alias("lo"), F.max(LSN).alias("hi"))
        .first()
    )
    return (None if row["lo"] is None else bytes(row["lo"])), (None if row["hi"] is None else bytes(row["hi"]))


def in_range(log: DataFrame, lo: bytes | None = None, hi: bytes | None = None, lo_exclusive: bool = False) -> DataFrame:
    cond = F.lit(True)
    if lo is not None:
        lit = F.lit(bytearray(lo))
        cond = cond & ((F.col(LSN) > lit) if lo_exclusive else (F.col(LSN) >= lit))
    if hi is not None:
        cond = cond & (F.col(LSN) <= F.lit(bytearray(hi)))
    return log.where(cond)


def all_changes(log: DataFrame, lo: bytes | None = None, hi: bytes | None = None, lo_exclusive: bool = False) -> DataFrame:
    """Every distinct log row in a position range with its decoded operation."""
    return distinct_log(in_range(log, lo, hi, lo_exclusive)).withColumn("op", op_name(OP))


def net_changes(
    log: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    lo: bytes | None = None,
    hi: bytes | None = None,
    lo_exclusive: bool = False,
    group: Sequence[str] = (),
) -> DataFrame:
    """At most one change per key for a range, from its first and last change.

    insert .. insert/update -> insert with last values; insert .. delete -> no
    row; update/delete .. insert/update -> update with last values;
    update/delete .. delete -> delete with NULL payload. ``last_lsn`` is the
    position of the last change. ``group`` nets separately per extra column
    (for example one cycle per day). Repeated log rows need no
    de-duplication here: first and last change are the same with copies. Grouped min/max over (position, seqval) are
    partial aggregates, so hot keys are reduced before the shuffle.
    """
    changes = changes_only(in_range(log, lo, hi, lo_exclusive), distinct=False)
    order = F.struct(F.col(LSN), F.col(SEQ))
    last = F.struct(F.col(LSN), F.col(SEQ), F.col(OP).alias("_last_op"), *[F.col(c) for c in payload])
    per_key = changes.groupBy(*group, *keys).agg(
        F.min_by(F.col(OP), order).alias("_first_op"),
        F.max(last).alias("_last"),
    )
    first_insert = F.col("_first_op") == OP_INSERT
    last_delete = F.col("_last._last_op") == OP_DELETE
    op = (
        F.when(first_insert & ~last_delete, F.lit("insert"))
        .when(first_insert & last_delete, F.lit(None))
        .when(~last_delete, F.lit("update"))
        .otherwise(F.lit("delete"))
    )
    return (
        per_key.withColumn("op", op)
        .where(F.col("op").isNotNull())
        .select(
            *group,
            *keys,
            "op",
            *[F.when(F.col("op") != "delete", F.col("_last." + c)).alias(c) for c in payload],
            F.col("_last." + LSN).alias("last_lsn"),
        )
    )


def net_key_changes(
    log: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    lo: bytes | None = None,
    hi: bytes | None = None,
    lo_exclusive: bool = False,
) -> DataFrame:
    """At most one change per key for a range in which updates may change the key.

    Both halves of an update count: the row before it leaves its key, the row
    after it takes its own, which may be another one. A key was there before
    the range if its first row in it leaves, and is there afterwards if its
    last row takes. Both gives ``update``, only afterwards ``insert``, only
    before ``delete`` with a NULL payload, neither no row. Columns are those of
    ``net_changes``. The log must hold both halves of every update. First and
    last row are partial aggregates, so neither hot keys nor repeated log rows
    are shuffled one by one.
    """
    rows = in_range(log, lo, hi, lo_exclusive).where(F.col(OP).isin(*CHANGE_OPS, OP_UPDATE_BEFORE))
    order = F.struct(LSN, SEQ, OP)
    last = F.struct(LSN, OP, *payload)
    takes = [OP_INSERT, OP_UPDATE]
    ends = rows.groupBy(*keys).agg(F.min_by(OP, order).alias("_first_op"), F.max_by(last, order).alias("_last"))
    before, after = ~F.col("_first_op").isin(takes), F.col("_last")[OP].isin(takes)
    op = F.when(before & after, "update").when(after, "insert").when(before, "delete")
    return ends.withColumn("op", op).where(F.col("op").isNotNull()).select(
        *keys,
        "op",
        *[F.when(F.col("op") != "delete", F.col("_last")[c]).alias(c) for c in payload],
        F.col("_last")[LSN].alias("last_lsn"),
    )


def as_of(log: DataFrame, keys: Sequence[str], payload: Sequence[str], instant: str | dt.datetime | None = None) -> DataFrame:
    """Each key's row image as of an instant: its last change at or before it, unless a delete."""
    changes = changes_only(log, distinct=False)
    if instant is not None:
        changes = changes.where(F.col(TIME) <= ntz(instant))
    last = F.struct(F.col(LSN), F.col(SEQ), F.col(OP).alias("_op"), *[F.col(c) for c in payload])
    return (
        changes.groupBy(*keys)
        .agg(F.max(last).alias("_last"))
        .where(F.col("_last._op") != OP_DELETE)
        .select(*keys, *[F.col("_last." + c).alias(c) for c in payload], F.col("_last." + LSN).alias("as_of_lsn"))
    )


def history(log: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """Type-2 history: one row per version opened by an insert or update.

    Changes are numbered in (key, position, seqval) order by a range-partitioned
    sort, so a key with a large share of all changes is split across tasks.
    The change that ends a version is the next row in that order (an
    equi-join on index + 1), and version numbers come from a second dense
    numbering of the opening rows minus the key's first opening index.
    """
    changes = changes_only(log).select(key, LSN, SEQ, OP, TIME, *payload)
    indexed = with_global_index(changes, [key, LSN, SEQ], "_i")
    nxt = indexed.select(
        (F.col("_i") - 1).alias("_i"),
        F.col(key).alias("_next_key"),
        F.col(LSN).alias("_next_lsn"),
        F.col(TIME).alias("_next_time"),
        F.col(OP).alias("_next_op"),
    )
    opened = indexed.where(F.col(OP).isin(OP_INSERT, OP_UPDATE)).join(nxt, "_i", "left")
    same = F.col("_next_key") == F.col(key)
    numbered = with_global_index(opened, [key, LSN, SEQ], "_v")
    first = numbered.groupBy(key).agg(F.min("_v").alias("_v0"))
    ended = F.when(same, op_name(F.col("_next_op")))
    return numbered.join(first, key).select(
        key,
        (F.col("_v") - F.col("_v0") + 1).cast("int").alias("version"),
        *payload,
        F.col(TIME).alias("valid_from"),
        F.when(same, F.col("_next_time")).alias("valid_to"),
        F.col(LSN).alias("valid_from_lsn"),
        F.when(same, F.col("_next_lsn")).alias("valid_to_lsn"),
        ended.alias("ended_by"),
        ended.isNull().alias("is_current"),
    )



def daily_totals(log: DataFrame, keys: Sequence[str], group: str, sums: Sequence[str]) -> DataFrame:
    """Keys alive at the end of every day, counted by ``group``, with the totals of ``sums``.

    Returns ``day``, ``group``, ``n`` and the sums, for each day of the log and each value
    that some key has then. A key whose first row is a delete or the image before an update was there
    from the start. The log is reduced to a row per key and changed day first; such a row takes
    the key out of its old total and adds it to the new one, and running sums
    over the days give the totals. No step holds more than one row per day for any key or group.
    """
    images = log.where(F.col(OP).isin(OP_UPDATE_BEFORE, *CHANGE_OPS)).withColumn("day", F.to_date(TIME))
    first, last = images.agg(F.min("day"), F.max("day")).first()
    values = F.struct(F.col(group).alias("group"), *[F.col(c) for c in sums])
    row = F.struct(F.col(LSN), F.col(SEQ), F.col(OP).alias("op"), values.alias("v"))
    per_day = images.groupBy(*keys, "day").agg(F.min(row).alias("start"), F.max(F.when(F.col(OP) != OP_UPDATE_BEFORE, row)).alias("end"))
    days = Window.partitionBy(*keys).orderBy("day")
    known = per_day.select(
        *keys, "day", F.row_number().over(days).alias("nth"), F.max("end").over(days).alias("end"),
        F.min("start").over(Window.partitionBy(*keys)).alias("start"),
    )
    original = F.when(F.col("start.op").isin(OP_DELETE, OP_UPDATE_BEFORE), F.col("start.v"))
    after = F.when(F.col("end").isNull(), original).when(F.col("end.op") != OP_DELETE, F.col("end.v"))
    states = known.select(*keys, "day", "nth", original.alias("original"), after.alias("after"))
    before = F.when(F.col("nth") == 1, F.col("original")).otherwise(F.lag("after").over(days))
    begins = F.when(F.col("nth") == 1, F.col("original"))
    moves = states.select("day", "after", before.alias("before"), begins.alias("begins")).select(
        F.explode(F.array(
            F.struct("day", F.lit(1).alias("sign"), F.col("after").alias("v")),
            F.struct("day", F.lit(-1).alias("sign"), F.col("before").alias("v")),
            F.struct(F.lit(first).cast("date").alias("day"), F.lit(1).alias("sign"), F.col("begins").alias("v")),
        )).alias("m")
    ).where("m.v IS NOT NULL")
    signed = [F.sum(F.when(F.col("m.sign") > 0, F.col(f"m.v.{c}")).otherwise(-F.col(f"m.v.{c}"))).alias(c) for c in sums]
    changes = moves.groupBy(F.col("m.day").alias("day"), F.col("m.v.group").alias("group")).agg(F.sum("m.sign").alias("n"), *signed)
    by_group = Window.partitionBy("group").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_group), 1), F.lit(last).cast("date"))
    totals = changes.select("group", *[F.sum(c).over(by_group).alias(c) for c in ("n", *sums)], F.sequence("day", until).alias("days"))
    return totals.where("n > 0").select(F.explode("days").alias("day"), F.col("group").alias(group), "n", *sums)
