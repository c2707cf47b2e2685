"""Checks on landed batches and exported change logs before they are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..context import new_run_dir
from ..functions.markers import OP_UPDATE, OP_UPDATE_BEFORE
from ..operators import cdc
from ..functions.ordering import with_global_index, with_running_max
from .common import table

FEED_KEYS = ["zone", "merchant_id"]


def feed_batch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: rows, distinct rows, changes by kind, keys, multi-change keys, arrival times."""
    feed = table(spark, root, "merchant_feed")
    per_row = feed.groupBy("batch_seq", "row_pos").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("row_marker").alias("m"),
        F.first("zone").alias("zone"),
        F.first("merchant_id").alias("merchant_id"),
        F.min("arrived_at").alias("_first"),
        F.max("arrived_at").alias("_last"),
    )
    per_key = per_row.groupBy("batch_seq", *FEED_KEYS).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("_copies").alias("_all"),
        F.count_if(F.col("m").isNull() | (F.col("m") == 0)).alias("_ins"),
        F.count_if(F.col("m") == 1).alias("_upd"),
        F.count_if(F.col("m") == 2).alias("_del"),
        F.count_if(F.col("m") == 4).alias("_ups"),
        F.count_if(F.col("m").isNotNull() & ~F.col("m").isin(0, 1, 2, 4)).alias("_bad"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return per_key.groupBy("batch_seq").agg(
        F.sum("_all").cast("long").alias("total_rows"),
        F.sum("_rows").cast("long").alias("distinct_rows"),
        F.sum("_ins").cast("long").alias("inserts"),
        F.sum("_upd").cast("long").alias("updates"),
        F.sum("_del").cast("long").alias("deletes"),
        F.sum("_ups").cast("long").alias("upserts"),
        F.sum("_bad").cast("long").alias("invalid"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_rows") >= 2).alias("multi_change_keys"),
        F.min("_first").alias("first_arrival"),
        F.max("_last").alias("last_arrival"),
    )


def flag_feed_rows(feed: DataFrame) -> DataFrame:
    """Distinct landed rows with the first reason they must be quarantined, if any."""
    m = F.col("row_marker")
    payload_set = F.col("merchant_name").isNotNull() | F.col("email").isNotNull() | F.col("category_code").isNotNull()
    reason = (
        F.when(m.isNotNull() & ~m.isin(0, 1, 2, 4), "bad_marker")
        .when(F.col("zone").isNull() | F.col("merchant_id").isNull(), "null_key")
        .when((m == 2) & payload_set, "delete_with_payload")
    )
    return feed.dropDuplicates(["batch_seq", "row_pos"]).withColumn("reason", reason)


def validate_feed_rows(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Landed rows that must be quarantined before apply, written to a quarantine table."""
    flagged = flag_feed_rows(table(spark, root, "merchant_feed")).where(F.col("reason").isNotNull())
    path = quarantine_dir or f"{new_run_dir(spark, 'quarantine')}/merchant_feed"
    flagged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("batch_seq", "row_pos", "zone", "merchant_id", "row_marker", "reason")


def duplicate_delivery_check(spark: SparkSession, root: str) -> DataFrame:
    """Batches holding rows delivered more than once, with their surplus copies."""
    per_row = table(spark, root, "merchant_feed").groupBy("batch_seq", "row_pos").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_row.groupBy("batch_seq")
        .agg(
            F.sum("c").cast("long").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("c").cast("long").alias("max_copies"),
        )
        .withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))
        .where(F.col("repeated_rows") > 0)
        .select("batch_seq", "total_rows", "distinct_rows", "repeated_rows", "max_copies")
    )


def batch_arrivals(feed: DataFrame) -> DataFrame:
    """One row per batch number with its first arrival time (a partial aggregate)."""
    return feed.groupBy("batch_seq").agg(F.min("arrived_at").alias("first_arrival"))


def overtaking_counts(arrivals: DataFrame, late: DataFrame, block: int | None = None) -> DataFrame:
    """For each batch of ``late``: how many higher-numbered batches of
    ``arrivals`` have a strictly earlier first arrival.

    Counting every (late, later) pair is quadratic in the number of batches.
    Instead batches are ranked by number and by first arrival (ties share a
    rank) and both ranks are cut into blocks of ``block`` (about N^(2/3)),
    giving a grid of about N^(2/3) cells. A late batch's count is the sum of
    (1) whole cells with a higher number block and an earlier arrival block,
    from per-cell counts; (2) batches in its own number block; and (3) batches
    in its own arrival block with a higher number block, the last two by
    equi-joins on the block, each pairing a late batch with at most one block.
    The three parts are disjoint and together cover exactly the overtaking
    batches.
    """
    if block is None:
        block = max(1, round(arrivals.count() ** (2 / 3)))
    k = int(block)
    by_number = with_global_index(arrivals, ["batch_seq"], "_sr")
    by_arrival = with_global_index(by_number, ["first_arrival", "batch_seq"], "_ar")
    tie_rank = by_arrival.groupBy("first_arrival").agg(F.min("_ar").alias("_ar0"))
    points = by_arrival.join(tie_rank, "first_arrival").select(
        "batch_seq",
        "first_arrival",
        F.floor((F.col("_sr") - 1) / F.lit(k)).cast("long").alias("_sb"),
        F.floor((F.col("_ar0") - 1) / F.lit(k)).cast("long").alias("_ab"),
    )
    asked = late.select("batch_seq", "first_arrival").join(points.select("batch_seq", "_sb", "_ab"), "batch_seq")
    cells = points.groupBy(F.col("_sb").alias("_csb"), F.col("_ab").alias("_cab")).agg(F.count(F.lit(1)).alias("_c"))
    whole = (
        asked.join(cells, (F.col("_csb") > F.col("_sb")) & (F.col("_cab") < F.col("_ab")))
        .groupBy("batch_seq")
        .agg(F.sum("_c").alias("_n"))
    )
    other = points.select(
        F.col("batch_seq").alias("_s"), F.col("first_arrival").alias("_fa"), F.col("_sb").alias("_osb"), F.col("_ab").alias("_oab")
    )
    earlier = F.col("_fa") < F.col("first_arrival")
    own_number_block = (
        asked.join(other, (F.col("_osb") == F.col("_sb")) & (F.col("_s") > F.col("batch_seq")) & earlier)
        .groupBy("batch_seq")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    own_arrival_block = (
        asked.join(other, (F.col("_oab") == F.col("_ab")) & (F.col("_osb") > F.col("_sb")) & earlier)
        .groupBy("batch_seq")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        whole.unionByName(own_number_block)
        .unionByName(own_arrival_block)
        .groupBy("batch_seq")
        .agg(F.sum("_n").cast("long").alias("overtaken_by"))
    )


def late_batch_report(spark: SparkSession, root: str, block: int | None = None) -> DataFrame:
    """Batches that landed after some higher-numbered batch.

    Works on the per-batch summary, one row per batch number. A batch is late
    when the smallest first arrival among higher numbers (a suffix minimum)
    is earlier than its own, which also gives its lead; the number of batches
    that overtook it is counted on a block grid, without pairing it with every
    higher-numbered batch.
    """
    arrivals = batch_arrivals(table(spark, root, "merchant_feed")).where(
        F.col("batch_seq").isNotNull() & F.col("first_arrival").isNotNull()
    )
    # The earliest arrival among a batch and all higher numbers, as a running maximum of negated
    # microseconds in descending number order (computed in bounded blocks of numbers). A batch is
    # late exactly when that minimum is earlier than its own arrival, and it is then the
    # earliest overtaking arrival.
    micros = F.unix_micros(F.col("first_arrival").cast("timestamp"))
    keyed = arrivals.select("batch_seq", "first_arrival", (-F.col("batch_seq")).alias("_desc"), (-micros).alias("_neg"), micros.alias("_us"))
    suffix = with_running_max(keyed, "_desc", "_neg", "_least_neg")
    late = suffix.where(-F.col("_least_neg") < F.col("_us"))
    counts = overtaking_counts(arrivals, late, block)
    return late.join(counts, "batch_seq").select(
        "batch_seq",
        "first_arrival",
        "overtaken_by",
        F.floor((F.col("_us") + F.col("_least_neg")) / F.lit(1_000_000)).cast("long").alias("lead_seconds"),
    )


def _with_previous(per_batch: DataFrame, cols: list[str]) -> DataFrame:
    """Each batch row with ``cols`` of the next lower batch number present,
    as ``_prev_<col>``: rows are numbered by a range-partitioned global index
    and joined to their predecessor on index - 1, so no window gathers all
    batches into one task."""
    indexed = with_global_index(per_batch, ["batch_seq"], "_i")
    previous = indexed.select((F.col("_i") + 1).alias("_i"), *[F.col(c).alias(f"_prev_{c}") for c in cols])
    return indexed.join(previous, "_i", "left").drop("_i")


def batch_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing batch numbers from 1 to the largest, with the next number present above each."""
    present = table(spark, root, "merchant_feed").where(F.col("batch_seq") >= 1).select("batch_seq").distinct()
    paired = _with_previous(present, ["batch_seq"])
    gaps = paired.select(
        F.coalesce(F.col("_prev_batch_seq"), F.lit(0)).alias("_prev"), F.col("batch_seq").alias("next_present")
    ).where(F.col("next_present") - F.col("_prev") > 1)
    return gaps.select(
        F.explode(F.sequence(F.col("_prev") + 1, F.col("next_present") - 1)).alias("_missing"), "next_present"
    ).select(F.col("_missing").cast("long").alias("missing_batch_seq"), F.col("next_present").cast("long"))


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which optional columns each batch carries, and where that changes."""
    per = table(spark, root, "merchant_feed").groupBy("batch_seq").agg(
        F.max(F.col("row_marker").isNotNull()).alias("has_marker"),
        F.max(F.col("seq_num").isNotNull()).alias("has_seq_num"),
    )
    paired = _with_previous(per, ["has_marker", "has_seq_num"])
    prev_m, prev_s = F.col("_prev_has_marker"), F.col("_prev_has_seq_num")
    changed = F.when(prev_m.isNull(), F.lit(False)).otherwise((prev_m != F.col("has_marker")) | (prev_s != F.col("has_seq_num")))
    return paired.select("batch_seq", "has_marker", "has_seq_num", changed.alias("schema_changed"))


def validate_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Surplus copies, undefined operations and update halves without their partner."""
    log = table(spark, root, "account_cdc")
    cols = ["start_lsn", "seqval", "operation", "account_id"]
    copies = log.groupBy(*cdc.ROW_ID).agg(F.count(F.lit(1)).alias("_n"), F.first("account_id").alias("account_id"))
    repeated = copies.where(F.col("_n") > 1).select(
        *cols, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy")
    ).select(*cols, F.lit("repeated").alias("reason"))
    distinct = copies.select(*cols)
    bad = distinct.where(~F.col("operation").between(1, 4)).select(*cols, F.lit("bad_operation").alias("reason"))
    halves = (
        distinct.where(F.col("operation").isin(OP_UPDATE_BEFORE, OP_UPDATE))
        .groupBy("start_lsn", "seqval", "account_id")
        .agg(
            F.max((F.col("operation") == OP_UPDATE_BEFORE).cast("int")).alias("_b"),
            F.max((F.col("operation") == OP_UPDATE).cast("int")).alias("_a"),
        )
        .where(F.col("_a") + F.col("_b") == 1)
    )
    unpaired = halves.select(
        "start_lsn",
        "seqval",
        F.when(F.col("_b") == 1, OP_UPDATE_BEFORE).otherwise(OP_UPDATE).cast("int").alias("operation"),
        "account_id",
        F.lit("unpaired_update").alias("reason"),
    )
    return repeated.unionByName(bad).unionByName(unpaired)


def missed_by_cursor(
    spark: SparkSession,
    root: str,
    first_poll: str = "2025-01-02 00:00:00",
    polls: int = 547,
) -> DataFrame:
    """Source rows a strict created_on cursor skips because they commit late.

    Commit order is txn_id order, so a row commits when the running maximum of
    created_on reaches it (computed blockwise, without a global window). Each
    row is first seen at the first daily poll at or after its commit; the
    cursor at a poll is the largest created_on seen by the previous poll,
    which comes from a per-poll table of ``polls`` rows.
    """
    from ..functions.ordering import with_running_max
    from ..functions.timefmt import ntz

    txn = table(spark, root, "card_txn").where(F.col("created_on").isNotNull()).select("txn_id", "created_on")
    committed = with_running_max(txn, "txn_id", "created_on", "commit_at")
    start = ntz(first_poll)
    micros = F.expr("timestampdiff(MICROSECOND, {0}, commit_at)".format(f"TIMESTAMP_NTZ '{first_poll}'"))
    day = F.lit(86_400_000_000)
    poll_index = F.when(micros <= 0, F.lit(0)).otherwise(F.ceil(micros / day)).cast("int")
    seen = committed.withColumn("poll", poll_index).where(F.col("poll") < polls)
    per_poll = seen.groupBy("poll").agg(F.max("created_on").alias("_m"))
    cursor_at = per_poll.select(
        "poll", F.max("_m").over(Window.orderBy("poll").rowsBetween(Window.unboundedPreceding, -1)).alias("cursor_value")
    )
    missed = seen.join(F.broadcast(cursor_at), "poll").where(F.col("created_on") <= F.col("cursor_value"))
    return missed.select(
        "txn_id",
        "created_on",
        "commit_at",
        (start + F.make_interval(days=F.col("poll"))).cast("timestamp_ntz").alias("poll_time"),
        "cursor_value",
    )


# Reference SQL for the audits.
FEED_BATCH_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM merchant_feed),
k AS (SELECT batch_seq, zone, merchant_id, count(*) AS n FROM d GROUP BY ALL),
t AS (SELECT batch_seq, count(*) AS total_rows, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
      FROM merchant_feed GROUP BY batch_seq)
SELECT t.batch_seq, t.total_rows,
       (SELECT count(*) FROM d WHERE d.batch_seq = t.batch_seq) AS distinct_rows,
       (SELECT count(*) FROM d WHERE d.batch_seq = t.batch_seq AND coalesce(row_marker, 0) = 0) AS inserts,
       (SELECT count(*) FROM d WHERE d.batch_seq = t.batch_seq AND row_marker = 1) AS updates,
       (SELECT count(*) FROM d WHERE d.batch_seq = t.batch_seq AND row_marker = 2) AS deletes,
       (SELECT count(*) FROM d WHERE d.batch_seq = t.batch_seq AND row_marker = 4) AS upserts,
       (SELECT count(*) FROM d WHERE d.batch_seq = t.batch_seq AND row_marker NOT IN (0, 1, 2, 4)) AS invalid,
       (SELECT count(*) FROM k WHERE k.batch_seq = t.batch_seq) AS distinct_keys,
       (SELECT count(*) FROM k WHERE k.batch_seq = t.batch_seq AND n >= 2) AS multi_change_keys,
       t.first_arrival, t.last_arrival
FROM t
"""

VALIDATE_FEED_ROWS_SQL = """
SELECT batch_seq, row_pos, zone, merchant_id, row_marker,
       CASE WHEN row_marker IS NOT NULL AND row_marker NOT IN (0, 1, 2, 4) THEN 'bad_marker'
            WHEN zone IS NULL OR merchant_id IS NULL THEN 'null_key'
            ELSE 'delete_with_payload' END AS reason
FROM (SELECT DISTINCT * FROM merchant_feed)
WHERE (row_marker IS NOT NULL AND row_marker NOT IN (0, 1, 2, 4)) OR zone IS NULL OR merchant_id IS NULL
   OR (row_marker = 2 AND (merchant_name IS NOT NULL OR email IS NOT NULL OR category_code IS NOT NULL))
"""

DUPLICATE_DELIVERY_CHECK_SQL = """
SELECT batch_seq, sum(c) AS total_rows, count(*) AS distinct_rows, sum(c) - count(*) AS repeated_rows, max(c) AS max_copies
FROM (SELECT batch_seq, row_pos, count(*) AS c FROM merchant_feed GROUP BY ALL)
GROUP BY batch_seq HAVING sum(c) > count(*)
"""

LATE_BATCH_REPORT_SQL = """
WITH a AS (SELECT batch_seq, min(arrived_at) AS first_arrival FROM merchant_feed GROUP BY batch_seq)
SELECT b.batch_seq, b.first_arrival, count(*) AS overtaken_by,
       CAST(floor(epoch_us(b.first_arrival - min(c.first_arrival)) / 1000000) AS BIGINT) AS lead_seconds
FROM a b JOIN a c ON c.batch_seq > b.batch_seq AND c.first_arrival < b.first_arrival
GROUP BY b.batch_seq, b.first_arrival
"""

BATCH_GAP_CHECK_SQL = """
WITH p AS (SELECT DISTINCT batch_seq FROM merchant_feed WHERE batch_seq >= 1),
e AS (SELECT range AS n FROM range(1, (SELECT max(batch_seq) FROM p) + 1))
SELECT n AS missing_batch_seq, (SELECT min(batch_seq) FROM p WHERE p.batch_seq > e.n) AS next_present
FROM e WHERE n NOT IN (SELECT batch_seq FROM p)
"""

FEED_SCHEMA_DRIFT_SQL = """
WITH b AS (SELECT batch_seq, bool_or(row_marker IS NOT NULL) AS has_marker, bool_or(seq_num IS NOT NULL) AS has_seq_num
           FROM merchant_feed GROUP BY batch_seq)
SELECT batch_seq, has_marker, has_seq_num,
       coalesce((lag(has_marker) OVER w) <> has_marker OR (lag(has_seq_num) OVER w) <> has_seq_num, false) AS schema_changed
FROM b WINDOW w AS (ORDER BY batch_seq)
"""

VALIDATE_CHANGE_LOG_SQL = """
WITH g AS (SELECT start_lsn, seqval, operation, account_id, count(*) AS n FROM account_cdc GROUP BY ALL),
rep AS (SELECT start_lsn, seqval, operation, account_id, 'repeated' AS reason
        FROM g, range(1, g.n) AS t(i) WHERE g.n > 1),
bad AS (SELECT start_lsn, seqval, operation, account_id, 'bad_operation' AS reason FROM g WHERE operation NOT BETWEEN 1 AND 4),
unp AS (SELECT x.start_lsn, x.seqval, x.operation, x.account_id, 'unpaired_update' AS reason FROM g x
        WHERE x.operation IN (3, 4) AND NOT EXISTS (
          SELECT 1 FROM g y WHERE y.start_lsn = x.start_lsn AND y.seqval = x.seqval AND y.account_id = x.account_id
            AND y.operation = 7 - x.operation))
SELECT * FROM rep UNION ALL SELECT * FROM bad UNION ALL SELECT * FROM unp
"""

MISSED_BY_CURSOR_SQL = """
WITH t AS (SELECT txn_id, created_on, max(created_on) OVER (ORDER BY txn_id) AS commit_at
           FROM card_txn WHERE created_on IS NOT NULL),
p AS (SELECT k, TIMESTAMP '2025-01-02' + k * INTERVAL 1 DAY AS poll FROM range(0, 547) AS r(k)),
s AS (SELECT t.*, (SELECT min(k) FROM p WHERE p.poll >= t.commit_at) AS k FROM t),
c AS (SELECT p.k, p.poll, (SELECT max(created_on) FROM t WHERE t.commit_at <= p.poll - INTERVAL 1 DAY) AS cur
      FROM p WHERE p.k > 0)
SELECT s.txn_id, s.created_on, s.commit_at, c.poll AS poll_time, c.cur AS cursor_value
FROM s JOIN c ON s.k = c.k WHERE c.cur IS NOT NULL AND s.created_on <= c.cur
"""
