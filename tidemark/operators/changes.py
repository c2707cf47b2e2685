"""Applying change rows by key: replay, apply, compaction.

Rules: changes are ordered by batch number, then row position; the last
change per key decides. Markers 0, 1 and 4 write the whole row (NULLs
included) whether or not the key exists; marker 2 removes the key and needs
only the key. Keys compare exactly and null-safely. Rows with an undefined
marker are never applied.

Every "last change per key" is a grouped ``max`` over a struct that starts
with the ordering columns. It is a partial aggregation: each map task reduces
a key to one row before the shuffle, so a key holding a large share of all
changes still sends only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import null_safe_on, prefixed
from ..functions.markers import DELETE, INSERT, MARKER, is_valid_marker, marker_or_insert

BATCH = "_batch_seq"
POS = "_row_pos"
LAST_BATCH = "last_batch_seq"


def valid_changes(changes: DataFrame, marker: str = MARKER) -> DataFrame:
    """Changes that may be applied: a NULL marker reads as insert, undefined markers are left out."""
    return changes.withColumn(marker, marker_or_insert(marker)).where(is_valid_marker(marker))


def invalid_changes(changes: DataFrame, marker: str = MARKER) -> DataFrame:
    """Changes to quarantine: a marker that is neither NULL nor 0, 1, 2, 4."""
    return changes.where(F.col(marker).isNotNull() & ~is_valid_marker(marker))


def last_change_per_key(
    changes: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    order: Sequence[str] = (BATCH, POS),
    marker: str = MARKER,
) -> DataFrame:
    """One row per key: the key's last change by ``order``, with its marker and payload.

    Payload columns may be of any type, maps too. Copies of a change count once, but two
    different changes in the same place have no order, and the job fails if they would
    decide a key (maps are not compared). Without keys a table is
    append-only: nothing replaces a row, every insert stays, and any other
    change fails, since nothing tells which row it means.
    """
    packed = F.struct(*[F.col(c) for c in order], F.col(marker).alias(marker), *[F.col(c) for c in payload])
    if not keys:
        refused = F.raise_error(F.lit("a table without a key takes inserts only")).cast("boolean")
        inserts = changes.where(F.when(F.col(marker) == INSERT, True).otherwise(refused))
        return inserts.select(packed.alias("_last")).select("_last.*")
    place = [F.col(c) for c in order]
    types = dict(changes.dtypes)
    content = F.xxhash64(marker, *[c for c in payload if "map<" not in types[c] and "variant" not in types[c]])
    decided = changes.groupBy(*keys).agg(
        F.max_by(packed, F.struct(*place)).alias("_last"),
        F.max(F.struct(*place, content.alias("_is"))).alias("_high"),
        F.max(F.struct(*place, F.bitwise_not(content).alias("_not"))).alias("_low"),
    )
    unordered = F.raise_error(F.lit(f"two different changes to one key share the same {' and '.join(order)}"))
    only = F.when(F.col("_high._is") == F.bitwise_not(F.col("_low._not")), F.col("_last")).otherwise(unordered)
    return decided.select(*keys, only.alias("_last")).select(*keys, "_last.*")


def replay(
    changes: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    batch: str = BATCH,
    pos: str = POS,
    upto: int | None = None,
    marker: str = MARKER,
) -> DataFrame:
    """Fold ordered batches into the table as it stood after batch ``upto``.

    Ranking happens before deletes are dropped, so a delete is never undone by
    an older row of the same key.
    """
    if upto is not None:
        changes = changes.where(F.col(batch) <= F.lit(upto))
    decided = last_change_per_key(valid_changes(changes, marker), keys, payload, (batch, pos), marker)
    return decided.where(F.col(marker) != DELETE).select(
        *keys, *payload, F.col(batch).cast("long").alias(LAST_BATCH)
    )


def row_versions(changes: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Every state of every key over a feed, with the batches between which it holds.

    A row holds from ``first_batch`` until before ``end_batch`` (NULL: still);
    ``deleted`` tells whether a delete ended it. ``version_at`` reads the table after
    any batch from this, and a key takes one row per batch that writes it.
    """
    last = compact_changes(changes, keys, payload)
    following = Window.partitionBy(*keys).orderBy(BATCH)
    return last.select(
        *keys, *payload, F.col(MARKER), F.col(BATCH).alias("first_batch"), F.lead(BATCH).over(following).alias("end_batch"),
        F.coalesce(F.lead(MARKER).over(following) == DELETE, F.lit(False)).alias("deleted"),
    ).where(F.col(MARKER) != DELETE).drop(MARKER)


def version_at(versions: DataFrame, batch: int) -> DataFrame:
    """The table as it stood after ``batch``, from its ``row_versions``."""
    held = versions.where((F.col("first_batch") <= batch) & (F.col("end_batch").isNull() | (F.col("end_batch") > batch)))
    return held.withColumnRenamed("first_batch", LAST_BATCH).drop("end_batch", "deleted")


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    batch: str = BATCH,
    pos: str = POS,
    marker: str = MARKER,
) -> DataFrame:
    """The next replica version: target rows of untouched keys plus the written rows.

    ``target`` holds keys, payload and ``last_batch_seq``. Only the changed
    keys are shuffled against the target (an anti join, which adaptive
    execution turns into a broadcast when the change set is measured small).
    """
    decided = last_change_per_key(valid_changes(changes, marker), keys, payload, (batch, pos), marker)
    kept = target
    if keys:
        touched = prefixed(decided, keys, "_k_")
        kept = target.join(touched, null_safe_on(target, touched, keys, ["_k_" + k for k in keys]), "left_anti")
    written = decided.where(F.col(marker) != DELETE).select(
        *keys, *payload, F.col(batch).cast("long").alias(LAST_BATCH)
    )
    return kept.select(*keys, *payload, LAST_BATCH).unionByName(written)


def compact_changes(
    changes: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    batch: str = BATCH,
    pos: str = POS,
    marker: str = MARKER,
) -> DataFrame:
    """At most one change per batch and key: the one with the largest position."""
    packed = F.struct(F.col(pos), F.col(marker).alias(marker), *[F.col(c) for c in payload])
    if not keys:
        return valid_changes(changes, marker).select(batch, pos, marker, *payload)
    return (
        valid_changes(changes, marker)
        .groupBy(batch, *keys)
        .agg(F.max_by(packed, F.col(pos)).alias("_last"))
        .select(batch, *keys, "_last.*")
    )
