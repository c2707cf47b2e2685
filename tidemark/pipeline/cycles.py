"""Replication cycles: full load, timestamp increment, log-based cycle, project round.

Each cycle takes its mark first (high-water timestamp or newest log
position), then extracts with that mark as upper bound, publishes the batch
and stores the mark as the new cursor together with the batch. Only marks,
counts and file listings reach the driver; rows stay on the executors.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lsn import lsn_bytes, lsn_text
from ..functions.keys import null_safe_on, prefixed
from ..functions.markers import DELETE, INSERT, MARKER, UPDATE, UPSERT, OP_DELETE, OP_UPDATE_BEFORE, marker_of_op
from ..functions.ordering import with_global_index
from ..functions.timefmt import format_cursor, parse_cursor
from ..operators import cdc
from ..operators.changes import replay
from ..operators.extract import changed_since, mark_by_condition, mark_by_modified, mark_inserts, passes_cursor
from ..operators.watermark import high_water_value
from ..sources.landing import LandingTable, Published
from .specs import TableSpec, validate_spec

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CycleResult:
    batch: int | None
    rows: int
    cursor: str | None
    table_dir: str
    metrics: dict | None = None


def full_load(
    spark: SparkSession,
    source: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    ts_cols: Sequence[str] = (),
    cursor: str | None = None,
    extra: dict | None = None,
) -> CycleResult:
    """Publish every source row, unmarked, as batch 1 of a new generation.

    The descriptor (key columns) is written if absent, the high-water mark of
    ``ts_cols`` is taken before the snapshot and stored as its cursor, with the
    entries of ``extra``. Any earlier batches of the table become unreadable
    once the snapshot is complete, so a reload is the same call on a folder
    that already holds batches, and a failed one changes nothing.
    """
    lt = LandingTable(spark, table_dir)
    lt.ensure_descriptor(list(keys))
    if cursor is None and ts_cols:
        cursor = format_cursor(high_water_value(source, ts_cols))
    pub = lt.publish_reload(source, cursor, extra)
    return CycleResult(pub.number, pub.rows, pub.cursor, table_dir)


def timestamp_extract(
    source: DataFrame,
    ts_cols: Sequence[str],
    cursor: str | None,
    upto: dt.datetime | None,
    mode: str = "audit",
    inclusive: bool = False,
    condition: str | None = None,
    modified_col: str = "modified_on",
) -> DataFrame:
    """Changed rows between the cursor and the mark, with their markers.

    ``mode`` is ``audit`` (insert when never modified, else update),
    ``condition`` (update where the predicate holds) or ``only_insert``.
    Without a cursor all rows up to the mark are taken, undated ones too.
    """
    since = parse_cursor(cursor)
    if since is not None:
        extract = source.where(F.lit(False)) if upto is None else changed_since(source, ts_cols, since, inclusive, upto)
    elif upto is None:
        extract = source
    else:
        undated = reduce(and_, [F.col(c).isNull() for c in ts_cols])
        extract = source.where(undated | passes_cursor(ts_cols, upto=upto))
    if mode == "audit":
        if modified_col in source.columns:
            return mark_by_modified(extract, modified_col)
        return mark_inserts(extract)
    if mode == "condition":
        return mark_by_condition(extract, condition)
    if mode == "only_insert":
        return mark_inserts(extract)
    raise ValueError(f"unknown timestamp mode {mode!r}")


def landed_cursor(lt: LandingTable, ts_cols: Sequence[str]) -> tuple[str | None, bool]:
    """The cursor that the next cycle starts from, and whether the newest batch stores it.

    If another tool wrote the newest batch, the latest timestamp in all batches
    is used; only the timestamp columns are read. A missing batch number raises.
    """
    last = lt.last_cursor()
    if last is not None:
        return last.get("cursor"), True
    feed = lt.read_batches() if ts_cols else None
    present = [c for c in ts_cols if feed is not None and c in feed.columns]
    return (format_cursor(high_water_value(feed, present)) if present else None), False


def _kinds() -> dict[str, Column]:
    """Changes by kind, counted while a batch is written."""
    return {name: F.count_if(F.col(MARKER) == m) for name, m in (("inserts", INSERT), ("updates", UPDATE), ("deletes", DELETE))}


def sync_timestamp(
    spark: SparkSession,
    source: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    ts_cols: Sequence[str],
    mode: str = "audit",
    inclusive: bool = False,
    condition: str | None = None,
    cursor: str | None = None,
    number: int | None = None,
    skip_empty: bool = True,
) -> CycleResult:
    """One incremental cycle; the cursor defaults to the last published batch's.

    Strict ``>`` suits audit columns; inclusive ``>=`` re-sends rows on the
    cursor, which keyed replicas absorb. Keyless tables must use strict. If
    the batches were written by a tool that stores no cursor, it is found in
    their rows, and rows with that very time are sent again if there are keys:
    some may have been written after the batch.
    """
    lt = LandingTable(spark, table_dir)
    lt.ensure_descriptor(list(keys))
    if cursor is None:
        cursor, stored = landed_cursor(lt, ts_cols)
        inclusive = inclusive or (not stored and bool(keys))
    if not keys and inclusive:
        raise ValueError("a table without keys is append-only and needs a strict cursor")
    mark = high_water_value(source, ts_cols)
    extract = timestamp_extract(source, ts_cols, cursor, mark, mode, inclusive, condition)
    new_cursor = format_cursor(mark) if mark is not None else cursor
    pub: Published = lt.publish(extract, cursor=new_cursor, number=number, skip_empty=skip_empty, metrics=_kinds())
    return CycleResult(pub.number, pub.rows, new_cursor if pub.number is not None else cursor, table_dir, pub.metrics)


def sync_late_commits(
    spark: SparkSession,
    source: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    ts_cols: Sequence[str],
    overlap: dt.timedelta,
) -> CycleResult:
    """One incremental cycle that also finds rows which committed behind the cursor.

    A row may become visible after others with later timestamps. The cycle
    therefore looks at all rows from ``overlap`` before the cursor on, and at undated
    ones, and leaves out those that a landed batch holds with the same
    timestamps. The batches themselves are what is compared with, so a cycle that is
    repeated after a stop sends nothing twice. The same filter on both sides
    reaches the Parquet scans. The batch is published even when empty.
    """
    lt = LandingTable(spark, table_dir)
    last = lt.last_cursor()
    if last is None:
        return full_load(spark, source, table_dir, keys, ts_cols)
    mark = high_water_value(source, ts_cols)
    since = parse_cursor(last["cursor"])
    window = reduce(and_, [F.col(c).isNull() for c in ts_cols])
    window = window | (passes_cursor(ts_cols, since - overlap, True) if since is not None else F.lit(True))
    sent = lt.read_batches().where(window).select(*[F.col(c).alias(f"_sent_{c}") for c in (*keys, *ts_cols)])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_sent_{c}")) for c in (*keys, *ts_cols)])
    fresh = source.where(window).join(sent, same, "left_anti")
    cursor = format_cursor(mark) if mark is not None else last["cursor"]
    pub = lt.publish(mark_by_modified(fresh, ts_cols[-1]), cursor=cursor, skip_empty=False, metrics=_kinds())
    return CycleResult(pub.number, pub.rows, cursor, table_dir, pub.metrics)


def sync_with_deletes(
    spark: SparkSession, source: DataFrame, table_dir: str, keys: Sequence[str], ts_cols: Sequence[str], replica: DataFrame | None
) -> CycleResult:
    """One incremental cycle that also delivers deletes, which no timestamp tells.

    ``replica`` holds what all earlier batches add up to, None before the first.
    A key that it holds and the source no longer shows was deleted; only the key
    columns of both sides are read for that. Changed rows are marked update if the
    replica holds their key, else insert. The source is read twice, so it should be
    a snapshot. The batch is published even when empty.
    """
    lt = LandingTable(spark, table_dir)
    last = lt.last_cursor()
    if last is None or replica is None:
        return full_load(spark, source, table_dir, keys, ts_cols)
    seen, mark = parse_cursor(last["cursor"]), high_water_value(source, ts_cols)
    changed = source if seen is None else source.where(passes_cursor(ts_cols, seen))
    theirs = ["_held_" + k for k in keys]
    held = prefixed(replica, keys, "_held_").withColumn("_held", F.lit(True))
    marked = changed.join(held, null_safe_on(changed, held, keys, theirs), "left").select(
        *source.columns, F.when(F.col("_held"), UPDATE).otherwise(INSERT).cast("int").alias(MARKER)
    )
    shown = source.select(*keys)
    gone = held.join(shown, null_safe_on(shown, held, keys, theirs), "left_anti")
    deletes = gone.select(*[F.col(t).alias(k) for k, t in zip(keys, theirs, strict=True)], F.lit(DELETE).cast("int").alias(MARKER))
    cursor = format_cursor(max(t for t in (seen, mark) if t is not None)) if seen or mark else None
    batch = marked.unionByName(deletes, allowMissingColumns=True)
    pub = lt.publish(batch, cursor=cursor, skip_empty=False, metrics=_kinds())
    return CycleResult(pub.number, pub.rows, cursor, table_dir, pub.metrics)


def changed_through(spark: SparkSession, query: str, name: str, ts_cols: Sequence[str], since: dt.datetime) -> DataFrame:
    """The rows of ``query`` that come from rows of table ``name`` changed at or after ``since``.

    The query runs unchanged, on a table expression of that name which holds the changed rows only.
    """
    later = " OR ".join(f"`{c}` >= TIMESTAMP_NTZ '{since.isoformat(sep=' ')}'" for c in ts_cols)
    return spark.sql(f"WITH `{name}` AS (SELECT * FROM `{name}` WHERE {later}) SELECT * FROM ({query})")


def join_cycle(
    spark: SparkSession, spec: TableSpec, landing: str, joined: dict[str, Sequence[str]], state: dict | None = None
) -> CycleResult:
    """One cycle of a spec whose base query joins tables: it sends each row that changed through any of them.

    The spec's timestamp keys tell when the main table's row changed; ``joined``
    names the other tables with their timestamp columns. Rows that only changed
    through those are marked insert-or-update, as nothing tells whether
    they were joined before. The joins must be inner ones, and rows that leave the
    result are not found. The new cursor is taken before the rows, and rows on a cursor are sent again.
    """
    reason = validate_spec(spark, spec)
    if reason is not None:
        raise ValueError(f"spec {spec.spec_id} cannot run: {reason}")
    state, table_dir, stamps = state or spec_progress(spark, spec, landing), spec_dir(spec, landing), spec.timestamp_keys
    source, since = spark.sql(spec.base_query), parse_cursor(state["cursor"])
    marks = [high_water_value(source, stamps), *[high_water_value(spark.table(t), cols) for t, cols in joined.items()]]
    cursor = format_cursor(max((m for m in marks if m is not None), default=since))
    if since is None:
        return full_load(spark, source, table_dir, spec.keys, cursor=cursor)
    own = passes_cursor(stamps, since, inclusive=True)
    batch = timestamp_extract(source.where(own), stamps, None, None, spec.mode, condition=spec.condition)
    others = [changed_through(spark, spec.base_query, name, cols, since).where(~own) for name, cols in joined.items()]
    if others:
        through = reduce(DataFrame.unionByName, others)
        through = through.dropDuplicates(spec.keys) if len(others) > 1 else through
        batch = batch.unionByName(through.withColumn(MARKER, F.lit(UPSERT).cast("int")))
    lt = LandingTable(spark, table_dir)
    lt.ensure_descriptor(spec.keys)
    pub = lt.publish(batch, cursor=cursor, number=int(state["next_file_sequence"]), skip_empty=False, metrics=_kinds())
    return CycleResult(pub.number, pub.rows, cursor, table_dir, pub.metrics)


def take_over(
    spark: SparkSession, source: DataFrame, table_dir: str, keys: Sequence[str], ts_cols: Sequence[str], mode: str = "audit"
) -> DataFrame:
    """Go on with a landing zone that another tool filled: publish the next batch and return the replica of all batches.

    The tool's numbered files need no cursor and stay as they are; a missing number raises.
    """
    sync_timestamp(spark, source, table_dir, keys, ts_cols, mode, skip_empty=False)
    payload = [c for c in source.columns if c not in keys]
    return replay(LandingTable(spark, table_dir).read_batches(), keys, payload)


def log_cycle(
    spark: SparkSession,
    log: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    payload: Sequence[str],
    after: bytes | None,
    net: bool = True,
    number: int | None = None,
    check_coverage: bool = True,
    newest: bytes | None = None,
    keys_change: bool = False,
) -> tuple[DataFrame, CycleResult]:
    """One log-based cycle: changes after the stored position up to the newest.

    Fails when the stored position is older than the log's oldest, since
    changes in between are lost. With ``keys_change``, an update that gives a
    row another key becomes a delete and an insert; the log must then hold the
    row before each update. Returns the published rows and the result.
    """
    lo, hi = cdc.position_bounds(log)
    if newest is not None:
        hi = newest
    if hi is None and check_coverage:
        raise cdc.LogCoverageError("the change log holds no rows")
    if check_coverage and after is not None and after < lo:
        raise cdc.LogCoverageError("the stored position is no longer covered by the log")
    lt = LandingTable(spark, table_dir)
    lt.ensure_descriptor(list(keys))
    if net:
        netted = cdc.net_key_changes if keys_change else cdc.net_changes
        rows = netted(log, keys, payload, lo=after, hi=hi, lo_exclusive=True)
        batch = rows.select(
            *keys,
            *payload,
            F.when(F.col("op") == "insert", 0).when(F.col("op") == "update", 1).otherwise(2).cast("int").alias(MARKER),
        )
    else:
        ranged = cdc.in_range(log, after, hi, lo_exclusive=True)
        # With changing keys, every update first removes the row from its old key.
        changes = cdc.distinct_log(ranged) if keys_change else cdc.changes_only(ranged)
        is_delete = F.col(cdc.OP).isin(OP_DELETE, OP_UPDATE_BEFORE)
        batch = with_global_index(
            changes.select(
                cdc.LSN,
                cdc.SEQ,
                *keys,
                *[F.when(~is_delete, F.col(c)).alias(c) for c in payload],
                F.when(is_delete, F.lit(DELETE)).otherwise(marker_of_op(cdc.OP)).cast("int").alias(MARKER),
                cdc.OP,
            ).where(F.col(MARKER).isNotNull()),
            [cdc.LSN, cdc.SEQ, cdc.OP],
            "change_pos",
        ).select("change_pos", cdc.LSN, cdc.SEQ, *keys, *payload, MARKER)
    pub = lt.publish(batch, cursor=lsn_text(hi), number=number, skip_empty=False, extra={"kind": "lsn"})
    return lt.read_batch(pub.number), CycleResult(pub.number, pub.rows, pub.cursor, table_dir)


def first_log_cycle(
    spark: SparkSession,
    log: DataFrame,
    source: DataFrame,
    table_dir: str,
    keys: Sequence[str],
) -> CycleResult:
    """First cycle of a log source: newest position first, then the full snapshot as batch 1."""
    _, hi = cdc.position_bounds(log)
    if hi is None:
        raise cdc.LogCoverageError("the change log holds no rows")
    return full_load(spark, source, table_dir, keys, cursor=lsn_text(hi))


def spec_dir(spec: TableSpec, landing: str) -> str:
    """The spec's landing folder; two projects may replicate a query of the same name."""
    return f"{landing.rstrip('/')}/{spec.project}/{spec.query_name}"


def spec_progress(spark: SparkSession, spec: TableSpec, landing: str) -> dict:
    """Next batch number and cursor of a spec.

    Both come from its newest published batch, so a run that stopped at any
    point repeats or resumes without a gap. The control table's own values
    hold only while nothing is published.
    """
    lt = LandingTable(spark, spec_dir(spec, landing))
    number = lt.next_number()
    if number == 1:
        return {"next_file_sequence": spec.next_file_sequence, "cursor": spec.cursor}
    return {"next_file_sequence": number, "cursor": landed_cursor(lt, spec.timestamp_keys)[0]}


def landed_rows(lt: LandingTable, keys: Sequence[str], like: DataFrame) -> DataFrame | None:
    """What a replica of the landed batches holds, with the columns of ``like``; None if nothing landed."""
    feed = lt.read_batches()
    if feed is None:
        return None
    payload = [f for f in like.schema.fields if f.name not in keys]
    lacking = {f.name: F.lit(None).cast(f.dataType) for f in payload if f.name not in feed.columns}
    return replay(feed.withColumns(lacking), keys, [f.name for f in payload]).select(like.columns)


def snapshot_cycle(
    spark: SparkSession,
    source: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    compare: Sequence[str] | None = None,
    previous: DataFrame | None = None,
    number: int | None = None,
    cursor: str | None = None,
) -> CycleResult:
    """Mode comparation: publish the changes from the previous snapshot to ``source``.

    The previous snapshot is ``previous`` or, by default, what the landed
    batches add up to, so that no copy of the source is kept. Without either,
    the cycle is a full load. The source is read once: whatever it holds
    then is what the batches add up to afterwards.
    """
    from ..operators.diff import diff_snapshots

    lt = LandingTable(spark, table_dir)
    if previous is None:
        previous = landed_rows(lt, keys, source)
    if previous is None:
        return full_load(spark, source, table_dir, keys, cursor=cursor)
    lt.ensure_descriptor(list(keys))
    batch = diff_snapshots(previous, source, keys, compare)
    pub = lt.publish(batch, cursor=cursor, number=number, skip_empty=False, metrics=_kinds())
    return CycleResult(pub.number, pub.rows, pub.cursor, table_dir, pub.metrics)


def spec_log_cycle(spark: SparkSession, spec: TableSpec, table_dir: str, state: dict, net: bool = True) -> CycleResult:
    """A log-based cycle driven by the spec's three stored queries.

    The newest-position query runs first. Without a stored position the full
    query is published as batch 1 with that position as cursor; otherwise the
    incremental query runs with ``:from_lsn`` and ``:to_lsn`` bound as SQL
    parameters and its changes are netted per key (or kept in log order).
    """
    newest = spark.sql(spec.query_new_lsn).first()
    hi = None if newest is None else newest[0]
    if hi is None:
        raise cdc.LogCoverageError("the change log holds no rows")
    stored = lsn_bytes(state.get("cursor"))
    nfs = state.get("next_file_sequence")
    if stored is None or not nfs or int(nfs) <= 1:
        return full_load(spark, spark.sql(spec.query_full), table_dir, spec.keys, cursor=lsn_text(hi))
    changes = spark.sql(spec.query_incremental, args={"from_lsn": bytearray(stored), "to_lsn": bytearray(hi)})
    # The incremental query from the very beginning shows how far back the log still reaches.
    oldest, _ = cdc.position_bounds(
        spark.sql(spec.query_incremental, args={"from_lsn": bytearray(len(hi)), "to_lsn": bytearray(hi)})
    )
    if oldest is not None and stored < oldest:
        raise cdc.LogCoverageError("the stored position is no longer covered by the log")
    payload = [c for c in changes.columns if c not in (*spec.keys, *cdc.ROW_ID, "update_mask", cdc.TIME)]
    _, res = log_cycle(
        spark, changes, table_dir, spec.keys, payload, stored, net=net, number=int(nfs), check_coverage=False, newest=bytes(hi),
        keys_change=not changes.where(F.col(cdc.OP) == OP_UPDATE_BEFORE).isEmpty(),
    )
    return CycleResult(res.batch, res.rows, lsn_text(hi), table_dir)


def spec_cycle(spark: SparkSession, spec: TableSpec, landing: str, state: dict | None = None) -> CycleResult:
    """Run one cycle of a spec against its landing folder ``<landing>/<project>/<query_name>``.

    The first cycle (next number 1, or nothing landed and no cursor) is a full
    load of the base query. Later cycles depend on the mode: ``condition`` and
    ``only_insert`` filter the base query on its timestamp keys (inclusive) and
    mark rows, all of them while no row had a timestamp;
    ``comparation`` publishes the differences from what has landed; ``cdc``
    reads the change log. Batches are published even when empty, each with
    the cursor that the next cycle starts from.
    """
    reason = validate_spec(spark, spec)
    if reason is not None:
        raise ValueError(f"spec {spec.spec_id} cannot run: {reason}")
    state = state or spec_progress(spark, spec, landing)
    table_dir = spec_dir(spec, landing)
    nfs = state.get("next_file_sequence")
    cursor = state.get("cursor")
    ts = spec.timestamp_keys
    if spec.mode == "cdc":
        return spec_log_cycle(spark, spec, table_dir, state)
    if spec.mode == "comparation":
        first = not nfs or int(nfs) <= 1
        source = spark.sql(spec.base_query)
        mark = format_cursor(high_water_value(source, ts)) if ts else None
        if first:
            return snapshot_cycle(spark, source, table_dir, spec.keys, cursor=mark)
        return snapshot_cycle(spark, source, table_dir, spec.keys, number=int(nfs), cursor=mark or cursor)
    lt = LandingTable(spark, table_dir)
    if not nfs or int(nfs) <= 1 or (parse_cursor(cursor) is None and not lt.published()):
        return full_load(spark, spark.sql(spec.base_query), table_dir, spec.keys, ts)
    source = spark.sql(spec.base_query)
    mark = high_water_value(source, ts)
    # Rows on the cursor are sent again; only keys absorb them.
    extract = timestamp_extract(source, ts, cursor, mark, spec.mode, bool(spec.keys), spec.condition)
    new_cursor = format_cursor(mark) if mark is not None else cursor
    lt.ensure_descriptor(spec.keys)
    pub = lt.publish(extract, cursor=new_cursor, number=int(nfs), skip_empty=False, metrics=_kinds())
    return CycleResult(pub.number, pub.rows, new_cursor, table_dir, pub.metrics)


PROJECT_REPORT = (
    "spec_id int, query_name string, status string, batch_seq bigint, row_count bigint, "
    "inserts bigint, updates bigint, deletes bigint, cursor_text string"
)


def run_project(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    landing: str,
    first_round: bool = False,
    parallelism: int = 4,
) -> DataFrame:
    """One replication round for every spec: validate all first, then run each
    valid active spec in its own mode as a concurrent Spark job. A failing spec
    is reported and does not stop the others. ``first_round`` treats every
    spec as a full load, as when the landing zone is empty; later rounds go on
    from each spec's newest batch. The report has one row per spec, with its
    batch's changes by kind."""
    from concurrent.futures import ThreadPoolExecutor

    reasons = {s.spec_id: validate_spec(spark, s) for s in specs}

    def run(spec: TableSpec):
        nothing = (None,) * 6
        if not spec.active:
            return (spec.spec_id, spec.query_name, "skipped_inactive", *nothing)
        if reasons[spec.spec_id] is not None:
            return (spec.spec_id, spec.query_name, "rejected", *nothing)
        try:
            state = {"next_file_sequence": 1, "cursor": None} if first_round else spec_progress(spark, spec, landing)
            res = spec_cycle(spark, spec, landing, state)
        except Exception:
            _logger.exception("spec %s (%s) failed", spec.spec_id, spec.query_name)
            return (spec.spec_id, spec.query_name, "failed", *nothing)
        # An unmarked batch holds inserts only.
        kinds = res.metrics or {"inserts": res.rows}
        counts = [int(kinds.get(k, 0)) for k in ("inserts", "updates", "deletes")]
        return (spec.spec_id, spec.query_name, "published", res.batch, res.rows, *counts, res.cursor)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(run, specs))
    return spark.createDataFrame(rows, PROJECT_REPORT)


CYCLE_REPORT = (
    "cycle int, poll_time timestamp_ntz, batch_seq bigint, row_count bigint, "
    "inserts bigint, updates bigint, cursor_after timestamp_ntz"
)


def run_timestamp_cycles(
    spark: SparkSession,
    source_at,
    polls: Sequence[dt.datetime],
    table_dir: str,
    keys: Sequence[str],
    ts_cols: Sequence[str],
) -> DataFrame:
    """Run a series of polls against a source: a full load at the first poll,
    then one strict audit-column cycle per poll. ``source_at(poll)`` gives the
    source as it stands at that poll. Returns one report row per cycle."""
    rows = []
    first = full_load(spark, source_at(polls[0]), table_dir, keys, ts_cols)
    rows.append((0, polls[0], first.batch, first.rows, first.rows, 0, parse_cursor(first.cursor)))
    cursor = first.cursor
    number = (first.batch or 0) + 1
    for k, poll in enumerate(polls[1:], start=1):
        res = sync_timestamp(spark, source_at(poll), table_dir, keys, ts_cols, "audit", False, cursor=cursor, number=number)
        m = res.metrics or {}
        rows.append((k, poll, res.batch, res.rows, int(m.get("inserts", 0)), int(m.get("updates", 0)), parse_cursor(res.cursor)))
        if res.batch is not None:
            number = res.batch + 1
        cursor = res.cursor
    return spark.createDataFrame(rows, CYCLE_REPORT)
