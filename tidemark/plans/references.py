"""Jobs that relate replicated tables to each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import table

#: Child table, its column and the parent table, whose column has the same name.
REFERENCES = (
    ("card_txn", "card_id", "card"),
    ("card_txn", "merchant_id", "merchant"),
    ("card", "account_id", "card_account"),
    ("card", "card_type_id", "card_type"),
    ("card_payment", "account_id", "card_account"),
    ("card_account", "cardholder_id", "cardholder_snap"),
)


def reference_report(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Rows, NULL references, orphan rows and distinct orphan values of one reference, in one row.

    The child is counted per value before the join, so a value that a third of
    all rows hold is one row there.
    """
    counts = child.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    held = parent.select(column).distinct().withColumn("_held", F.lit(True))
    orphan = F.col(column).isNotNull() & F.col("_held").isNull()

    def total(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).cast("long")

    return counts.join(held, column, "left").agg(
        total(F.lit(True)).alias("child_rows"),
        total(F.col(column).isNull()).alias("null_refs"),
        total(orphan).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    )


def cross_table_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose parent is missing, for every reference between the replicated tables.

    Tables are replicated independently, so a child can arrive before its
    parent. Of the cardholder snapshots only the latest counts.
    """
    snaps = table(spark, root, "cardholder_snap")
    latest = snaps.join(F.broadcast(snaps.agg(F.max("snap_date").alias("snap_date"))), "snap_date", "left_semi")
    reports = []
    for child, column, parent in REFERENCES:
        parents = latest if parent == "cardholder_snap" else table(spark, root, parent)
        names = [F.lit(x).alias(n) for x, n in ((child, "child_table"), (column, "child_column"), (parent, "parent_table"))]
        reports.append(reference_report(table(spark, root, child), parents, column).select(*names, "*"))
    return reduce(DataFrame.unionByName, reports)


def state_at(events: DataFrame, changes: DataFrame, key: str, at: str, row_id: str, state: str) -> DataFrame:
    """Add to each event the greatest ``state`` among its key's changes up to its time.

    Events and changes meet per key and hour, so a busy key is spread over its
    hours; what the earlier hours left comes from one row per key and hour.
    Events without a key or a time get NULL.
    """
    hour = F.datediff(F.col(at), F.lit("1970-01-01")).cast("long") * 24 + F.hour(at)
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    # Events that can have no state are spread by their own id instead of sharing one group.
    asked = events.select(
        "*", F.when(known, F.col(key)).alias("_key"), F.when(known, hour).otherwise(F.col(row_id)).alias("_hour")
    )
    given = changes.where(known).select(F.col(key).alias("_key"), hour.alias("_hour"), at, state)
    both = asked.withColumn("_event", F.lit(1)).unionByName(given.withColumn("_event", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy("_key", "_hour").orderBy(at, "_event").rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("_within", F.max(state).over(so_far)).where("_event = 1").drop(state, "_event")

    hours = given.groupBy("_key", "_hour").agg(F.max(state).alias("_last"))
    asked_hours = asked.where("_key IS NOT NULL").select("_key", "_hour").distinct()
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        asked_hours.join(hours, ["_key", "_hour"], "full")
        .select("_key", "_hour", F.max("_last").over(earlier).alias("_before"))
        .where("_before IS NOT NULL")
    )
    return (
        within.join(before, ["_key", "_hour"], "left")
        .withColumn(state, F.when(F.col("_key").isNotNull(), F.greatest("_within", "_before")))
        .drop("_key", "_hour", "_within", "_before")
    )


def txn_account_state(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its account's limit, balance and status when it was made."""
    cards = table(spark, root, "card").select("card_id", "account_id")
    txns = table(spark, root, "card_txn").select("txn_id", "card_id", F.col("created_on").alias("at"))
    image = ["start_lsn", "seqval", "operation", "credit_limit", "balance", "status"]
    log = table(spark, root, "account_cdc").where(F.col("operation").isin(1, 2, 4))
    changes = log.select("account_id", F.col("commit_time").alias("at"), F.struct(*image).alias("state"))
    found = state_at(txns.join(cards, "card_id", "left"), changes, "account_id", "at", "txn_id", "state")
    live = F.col("state.operation") != 1
    shown = [("credit_limit", "credit_limit"), ("balance", "balance"), ("status", "status"), ("start_lsn", "state_lsn")]
    return found.select("txn_id", "account_id", *[F.when(live, F.col(f"state.{c}")).alias(name) for c, name in shown])


CROSS_TABLE_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
  count(*) AS child_rows, count(*) - count({column}) AS null_refs,
  count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN ({held})) AS orphan_rows,
  count(DISTINCT {column}) FILTER (WHERE {column} NOT IN ({held})) AS orphan_keys
FROM {child}"""
    for child, column, parent in REFERENCES
    for held in [
        f"SELECT {column} FROM {parent} WHERE {column} IS NOT NULL"
        + (" AND snap_date = (SELECT max(snap_date) FROM cardholder_snap)" if parent == "cardholder_snap" else "")
    ]
)

TXN_ACCOUNT_STATE_SQL = """
WITH last_change AS (
  SELECT t.txn_id, max(l.start_lsn || l.seqval) AS pos
  FROM card_txn t JOIN card c USING (card_id)
  JOIN account_cdc l ON l.account_id = c.account_id AND l.commit_time <= t.created_on AND l.operation IN (1, 2, 4)
  GROUP BY t.txn_id
), images AS (
  SELECT DISTINCT start_lsn || seqval AS pos, account_id, start_lsn, credit_limit, balance, status
  FROM account_cdc WHERE operation IN (2, 4)
)
SELECT t.txn_id, c.account_id, i.credit_limit, i.balance, i.status, i.start_lsn AS state_lsn
FROM card_txn t LEFT JOIN card c USING (card_id)
LEFT JOIN last_change p USING (txn_id)
LEFT JOIN images i ON i.pos = p.pos AND i.account_id = c.account_id
"""
