"""Jobs over the exported change log of card accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.markers import MARKER, op_name
from ..functions.timefmt import hour_start
from ..operators import cdc
from .common import table

ACCOUNT_PAYLOAD = ["cardholder_id", "credit_limit", "balance", "status"]
JANUARY = ("2026-01-01 00:00:00", "2026-02-01 00:00:00")


def lsn_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Oldest and newest log positions, the number of distinct changes and their commit times."""
    return cdc.lsn_bounds(table(spark, root, "account_cdc"))


def lsn_range_for_times(spark: SparkSession, root: str, start: str = JANUARY[0], end: str = JANUARY[1]) -> DataFrame:
    """The position range covering the commits of a time window, with its change and commit counts."""
    log = table(spark, root, "account_cdc")
    lo, hi = cdc.positions_for_window(log, start, end)
    if lo is None:
        schema = "from_lsn binary, to_lsn binary, changes bigint, commits bigint"
        return spark.createDataFrame([(None, None, 0, 0)], schema)
    rows = cdc.distinct_log(cdc.in_range(log, lo, hi))
    return rows.agg(
        F.lit(bytearray(lo)).alias("from_lsn"),
        F.lit(bytearray(hi)).alias("to_lsn"),
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("start_lsn").alias("commits"),
    )


def _january(log: DataFrame):
    lo = cdc.first_position_at_or_after(log, JANUARY[0])
    hi = cdc.last_position_before(log, JANUARY[1])
    return lo, hi


def cdc_all_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change committed in January 2026, with position, order in commit and operation."""
    log = table(spark, root, "account_cdc")
    lo, hi = _january(log)
    if lo is None or hi is None:
        log = log.where(F.lit(False))
    return cdc.all_changes(log, lo, hi).select(
        "start_lsn", "seqval", "op", "account_id", *ACCOUNT_PAYLOAD, "commit_time"
    )


def cdc_net_changes(spark: SparkSession, root: str) -> DataFrame:
    """At most one net change per account for the January 2026 position range."""
    log = table(spark, root, "account_cdc")
    lo, hi = _january(log)
    if lo is None or hi is None:
        log = log.where(F.lit(False))
    return cdc.net_changes(log, ["account_id"], ACCOUNT_PAYLOAD, lo, hi)


def account_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every account from the change log, bounded by commit times."""
    return cdc.history(table(spark, root, "account_cdc"), "account_id", ACCOUNT_PAYLOAD)


def accounts_as_of_time(spark: SparkSession, root: str, instant: str = "2026-01-01 00:00:00") -> DataFrame:
    """Each account's row image as of an instant (time travel on the log)."""
    return cdc.as_of(table(spark, root, "account_cdc"), ["account_id"], ACCOUNT_PAYLOAD, instant)


def top_changed_accounts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The accounts with the most changes: the hot keys of the log."""
    changes = cdc.changes_only(table(spark, root, "account_cdc"))
    per = changes.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("operation") == 1).alias("deletes"),
        F.max("commit_time").alias("last_commit"),
    )
    top = per.orderBy(F.desc("changes"), F.asc("account_id")).limit(k)
    ranked = top.withColumn(
        "top_rank",
        F.row_number().over(Window.orderBy(F.desc("changes"), F.asc("account_id"))).cast("int"),
    )
    return ranked.select("top_rank", "account_id", "changes", "deletes", "last_commit")


def change_counts(changes: DataFrame, bucket) -> DataFrame:
    return (
        changes.withColumn("_bucket", bucket)
        .groupBy("_bucket", "operation")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_distinct("account_id").alias("accounts"),
            F.count_distinct("start_lsn").alias("commits"),
        )
    )


def change_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly change volume by kind of change."""
    changes = cdc.changes_only(table(spark, root, "account_cdc"))
    return change_counts(changes, hour_start("commit_time")).select(
        F.col("_bucket").alias("hour_start"), op_name("operation").alias("op"), "changes", "accounts", "commits"
    )


def daily_cdc_cycles(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """One net-change cycle per day over the whole log, each resuming after the previous position.

    Day D covers positions after the previous day's newest position up to the
    newest position committed before the next midnight. When the days'
    position ranges do not overlap (the usual case: positions grow with
    commit time), a change belongs to the cycle of its own commit day, which
    is verified on the small per-day table; otherwise each change is placed
    by comparing its position with the per-day upper positions. All cycles
    are netted in one grouped aggregate and published together in one write,
    one batch per day with that day's position as cursor.
    """
    from ..context import new_run_dir
    from ..functions.lsn import lsn_text
    from ..sources.landing import LandingTable

    log = table(spark, root, "account_cdc")
    days = (
        log.groupBy(F.to_date("commit_time").alias("day"))
        .agg(F.min("start_lsn").alias("dmin"), F.max("start_lsn").alias("dmax"))
        .withColumn("to_lsn", F.max("dmax").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("prev_to", F.lag("to_lsn").over(Window.orderBy("day")))
    )
    per_day = days.collect()
    ordered = all(r["prev_to"] is None or r["dmin"] > r["prev_to"] for r in per_day)
    if ordered:
        placed = log.withColumn("cycle_day", F.to_date("commit_time"))
    else:
        bounds = sorted((bytes(r["to_lsn"]), r["day"]) for r in per_day)
        tos = F.array(*[F.lit(bytearray(b)) for b, _ in bounds])
        dates = F.array(*[F.lit(d) for _, d in bounds])
        idx = F.size(F.filter(tos, lambda x: x < F.col("start_lsn")))
        placed = log.withColumn("cycle_day", F.element_at(dates, idx + 1))
    net = cdc.net_changes(placed, ["account_id"], ACCOUNT_PAYLOAD, group=["cycle_day"])
    changed_days = (
        cdc.changes_only(placed).groupBy("cycle_day").agg(F.count(F.lit(1)).alias("_n"))
        .join(days.select(F.col("day").alias("cycle_day"), "to_lsn"), "cycle_day")
        .withColumn("batch_seq", F.row_number().over(Window.orderBy("cycle_day")).cast("long"))
    )
    numbered = net.join(F.broadcast(changed_days.select("cycle_day", "batch_seq")), "cycle_day")
    batches = numbered.select(
        "account_id",
        *ACCOUNT_PAYLOAD,
        F.when(F.col("op") == "insert", 0).when(F.col("op") == "update", 1).otherwise(2).cast("int").alias(MARKER),
        "last_lsn",
        "batch_seq",
    )
    lt = LandingTable(spark, f"{landing or new_run_dir(spark, 'daily-cdc')}/card_account")
    lt.ensure_descriptor(["account_id"])
    cursors = {int(r["batch_seq"]): lsn_text(r["to_lsn"]) for r in changed_days.collect()}
    lt.publish_set(batches, "batch_seq", cursors=cursors)
    counts = net.groupBy("cycle_day").agg(
        F.count_if(F.col("op") == "insert").alias("inserts"),
        F.count_if(F.col("op") == "update").alias("updates"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
    )
    return (
        changed_days.join(counts, "cycle_day", "left")
        .na.fill(0, ["inserts", "updates", "deletes"])
        .select("cycle_day", "batch_seq", "to_lsn", "inserts", "updates", "deletes")
    )


def account_exposure_daily(spark: SparkSession, root: str) -> DataFrame:
    """Accounts, credit limits and balances per status at the end of every day."""
    totals = cdc.daily_totals(table(spark, root, "account_cdc"), ["account_id"], "status", ["credit_limit", "balance"])
    return totals.select(
        "day", "status", F.col("n").alias("accounts"),
        F.col("credit_limit").cast("decimal(28,2)").alias("total_credit_limit"), F.col("balance").cast("decimal(28,2)").alias("total_balance"),
    )


# Reference SQL for the log jobs.
_DISTINCT_LOG = "(SELECT DISTINCT * FROM account_cdc)"
_JANUARY_RANGE = """(SELECT min(start_lsn) FROM account_cdc WHERE commit_time >= TIMESTAMP '2026-01-01')
                    AND (SELECT max(start_lsn) FROM account_cdc WHERE commit_time < TIMESTAMP '2026-02-01')"""

LSN_BOUNDS_SQL = """
SELECT min(start_lsn) AS min_lsn, max(start_lsn) AS max_lsn, count(*) AS changes,
       arg_min(commit_time, start_lsn) AS first_commit, arg_max(commit_time, start_lsn) AS last_commit
FROM (SELECT DISTINCT * FROM account_cdc)
"""

LSN_RANGE_FOR_TIMES_SQL = """
WITH r AS (SELECT min(start_lsn) AS lo, max(start_lsn) AS hi FROM account_cdc
           WHERE commit_time >= TIMESTAMP '2026-01-01' AND commit_time < TIMESTAMP '2026-02-01')
SELECT r.lo AS from_lsn, r.hi AS to_lsn,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM account_cdc) d WHERE d.start_lsn BETWEEN r.lo AND r.hi) AS changes,
       (SELECT count(DISTINCT start_lsn) FROM account_cdc d WHERE d.start_lsn BETWEEN r.lo AND r.hi) AS commits
FROM r
"""

CDC_ALL_CHANGES_SQL = f"""
SELECT start_lsn, seqval,
       CASE operation WHEN 1 THEN 'delete' WHEN 2 THEN 'insert' WHEN 3 THEN 'update_before' WHEN 4 THEN 'update' END AS op,
       account_id, cardholder_id, credit_limit, balance, status, commit_time
FROM {_DISTINCT_LOG} WHERE start_lsn BETWEEN {_JANUARY_RANGE}
"""

_NET = """
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM account_cdc) WHERE operation IN (1, 2, 4) {cond}),
f AS (SELECT account_id,
             arg_min(operation, (start_lsn, seqval)) AS first_op,
             arg_max(operation, (start_lsn, seqval)) AS last_op,
             arg_max(cardholder_id, (start_lsn, seqval)) AS cardholder_id,
             arg_max(credit_limit, (start_lsn, seqval)) AS credit_limit,
             arg_max(balance, (start_lsn, seqval)) AS balance,
             arg_max(status, (start_lsn, seqval)) AS status,
             max(start_lsn) AS last_lsn
      FROM c GROUP BY account_id),
n AS (SELECT *, CASE WHEN first_op = 2 AND last_op <> 1 THEN 'insert'
                     WHEN first_op = 2 THEN NULL
                     WHEN last_op <> 1 THEN 'update' ELSE 'delete' END AS op FROM f)
"""

CDC_NET_CHANGES_SQL = _NET.format(cond=f"AND start_lsn BETWEEN {_JANUARY_RANGE}") + """
SELECT account_id, op,
       CASE WHEN op <> 'delete' THEN cardholder_id END AS cardholder_id,
       CASE WHEN op <> 'delete' THEN credit_limit END AS credit_limit,
       CASE WHEN op <> 'delete' THEN balance END AS balance,
       CASE WHEN op <> 'delete' THEN status END AS status,
       last_lsn
FROM n WHERE op IS NOT NULL
"""

ACCOUNT_HISTORY_SCD2_SQL = """
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM account_cdc) WHERE operation IN (1, 2, 4)),
o AS (SELECT *, lead(operation) OVER w AS next_op, lead(start_lsn) OVER w AS next_lsn, lead(commit_time) OVER w AS next_time
      FROM c WINDOW w AS (PARTITION BY account_id ORDER BY start_lsn, seqval))
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY start_lsn, seqval) AS INTEGER) AS version,
       cardholder_id, credit_limit, balance, status,
       commit_time AS valid_from, next_time AS valid_to, start_lsn AS valid_from_lsn, next_lsn AS valid_to_lsn,
       CASE next_op WHEN 4 THEN 'update' WHEN 2 THEN 'insert' WHEN 1 THEN 'delete' END AS ended_by,
       next_op IS NULL AS is_current
FROM o WHERE operation IN (2, 4)
"""

ACCOUNTS_AS_OF_TIME_SQL = """
SELECT account_id, cardholder_id, credit_limit, balance, status, start_lsn AS as_of_lsn FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY start_lsn DESC, seqval DESC) AS rn
  FROM (SELECT DISTINCT * FROM account_cdc) WHERE operation IN (1, 2, 4) AND commit_time <= TIMESTAMP '2026-01-01')
WHERE rn = 1 AND operation <> 1
"""

TOP_CHANGED_ACCOUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY changes DESC, account_id) AS INTEGER) AS top_rank, * FROM (
  SELECT account_id, count(*) AS changes, count(*) FILTER (WHERE operation = 1) AS deletes, max(commit_time) AS last_commit
  FROM (SELECT DISTINCT * FROM account_cdc) WHERE operation IN (1, 2, 4) GROUP BY account_id
  ORDER BY changes DESC, account_id LIMIT 20)
"""

CHANGE_VOLUME_BY_HOUR_SQL = """
SELECT date_trunc('hour', commit_time) AS hour_start,
       CASE operation WHEN 2 THEN 'insert' WHEN 4 THEN 'update' WHEN 1 THEN 'delete' END AS op,
       count(*) AS changes, count(DISTINCT account_id) AS accounts, count(DISTINCT start_lsn) AS commits
FROM (SELECT DISTINCT * FROM account_cdc) WHERE operation IN (1, 2, 4) GROUP BY ALL
"""

DAILY_CDC_CYCLES_SQL = """
WITH days AS (SELECT range::DATE AS d FROM range((SELECT min(commit_time)::DATE FROM account_cdc),
                                                  (SELECT max(commit_time)::DATE FROM account_cdc) + INTERVAL 1 DAY,
                                                  INTERVAL 1 DAY)),
tos AS (SELECT d, (SELECT max(start_lsn) FROM account_cdc WHERE commit_time < d + INTERVAL 1 DAY) AS to_lsn FROM days),
rng AS (SELECT d, to_lsn, lag(to_lsn) OVER (ORDER BY d) AS from_lsn FROM tos),
c AS (SELECT r.d, x.* FROM (SELECT DISTINCT * FROM account_cdc) x JOIN rng r
        ON x.start_lsn <= r.to_lsn AND (r.from_lsn IS NULL OR x.start_lsn > r.from_lsn)
      WHERE x.operation IN (1, 2, 4)),
f AS (SELECT d, account_id, arg_min(operation, (start_lsn, seqval)) AS first_op, arg_max(operation, (start_lsn, seqval)) AS last_op
      FROM c GROUP BY d, account_id),
n AS (SELECT d, CASE WHEN first_op = 2 AND last_op <> 1 THEN 'insert' WHEN first_op = 2 THEN NULL
                     WHEN last_op <> 1 THEN 'update' ELSE 'delete' END AS op FROM f)
SELECT r.d AS cycle_day, row_number() OVER (ORDER BY r.d) AS batch_seq, r.to_lsn,
       (SELECT count(*) FROM n WHERE n.d = r.d AND op = 'insert') AS inserts,
       (SELECT count(*) FROM n WHERE n.d = r.d AND op = 'update') AS updates,
       (SELECT count(*) FROM n WHERE n.d = r.d AND op = 'delete') AS deletes
FROM rng r WHERE EXISTS (SELECT 1 FROM c WHERE c.d = r.d)
"""

ACCOUNT_EXPOSURE_DAILY_SQL = """
WITH c AS (SELECT DISTINCT * FROM account_cdc WHERE operation BETWEEN 1 AND 4),
days AS (SELECT CAST(unnest(range(min(commit_time)::DATE::TIMESTAMP, max(commit_time)::DATE + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM c),
v AS (SELECT *, row_number() OVER w AS n FROM c WINDOW w AS (PARTITION BY account_id ORDER BY start_lsn, seqval, operation)),
-- The state before the first row counts as a version that ends there.
s AS (SELECT account_id, ''::BLOB AS start_lsn, ''::BLOB AS seqval, TIMESTAMP '1970-01-01' AS commit_time, 2 AS operation, status, credit_limit, balance
      FROM v WHERE n = 1 AND operation IN (1, 3)
      UNION ALL SELECT account_id, start_lsn, seqval, commit_time, operation, status, credit_limit, balance FROM c WHERE operation <> 3),
e AS (SELECT day, account_id, arg_max(struct_pack(operation, status, credit_limit, balance), (start_lsn, seqval)) AS x
      FROM days JOIN s ON s.commit_time < day + INTERVAL 1 DAY GROUP BY ALL)
SELECT day, x.status AS status, count(*) AS accounts, CAST(sum(x.credit_limit) AS DECIMAL(28,2)) AS total_credit_limit,
       CAST(sum(x.balance) AS DECIMAL(28,2)) AS total_balance
FROM e WHERE x.operation <> 1 GROUP BY ALL
"""
