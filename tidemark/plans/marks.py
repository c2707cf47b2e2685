"""Cursor marks and key checks on the source tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import new_run_dir
from ..functions.timefmt import cursor_text, ntz
from ..operators import keycheck
from ..operators.extract import passes_cursor
from ..operators.keycheck import check_keys as key_check
from ..operators.watermark import high_water_audit as audit_mark
from ..operators.watermark import high_water as multi_mark
from .common import SOURCE_TABLES, table

AUDIT_TABLES = ("card_txn", "card", "card_account", "card_payment", "merchant", "card_type")


def high_water_audit(spark: SparkSession, root: str) -> DataFrame:
    """High-water mark of each audit-column source table, also as seven-digit cursor text."""
    out = None
    for name in AUDIT_TABLES:
        one = audit_mark(table(spark, root, name)).select(
            F.lit(name).alias("table_name"),
            F.col("high_water"),
            cursor_text("high_water").alias("high_water_text"),
        )
        out = one if out is None else out.unionByName(one)
    return out


HIGH_WATER_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, greatest(max(created_on), max(modified_on)) AS high_water,
           strftime(greatest(max(created_on), max(modified_on)), '%Y-%m-%dT%H:%M:%S.%f') || '0' AS high_water_text
        FROM {t}"""
    for t in AUDIT_TABLES
)

# Sources and the timestamp keys their marks are taken over.
MULTI_SOURCES = (
    ("card_payment", ("created_on", "paid_on", "modified_on")),
    ("card_txn", ("created_on", "modified_on")),
    ("card_account", ("created_on",)),
)


def high_water_multi(spark: SparkSession, root: str) -> DataFrame:
    """High-water mark over any number of timestamp columns of each source."""
    out = None
    for name, cols in MULTI_SOURCES:
        one = multi_mark(table(spark, root, name), cols).select(F.lit(name).alias("table_name"), "high_water")
        out = one if out is None else out.unionByName(one)
    return out


HIGH_WATER_MULTI_SQL = """
SELECT 'card_payment' AS table_name, greatest(max(created_on), max(paid_on), max(modified_on)) AS high_water FROM card_payment
UNION ALL SELECT 'card_txn', greatest(max(created_on), max(modified_on)) FROM card_txn
UNION ALL SELECT 'card_account', max(created_on) FROM card_account
"""

# Proposed keys to vet: (table, key columns).
KEY_CHECKS = (
    ("card_txn", ("txn_id",)),
    ("cardholder_snap", ("cardholder_id",)),
    ("cardholder_snap", ("cardholder_id", "snap_date")),
    ("merchant_feed", ("zone", "merchant_id")),
    ("account_cdc", ("start_lsn", "seqval", "operation")),
    ("card", ("account_id",)),
)


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct keys, duplicated keys and NULL-key rows for each proposed key."""
    out = None
    for name, keys in KEY_CHECKS:
        one = key_check(table(spark, root, name), list(keys)).select(
            F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "*"
        )
        out = one if out is None else out.unionByName(one)
    return out


CHECK_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{",".join(k)}' AS key_columns,
           CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, count(*) AS distinct_keys,
           count(*) FILTER (WHERE n > 1) AS duplicated_keys,
           CAST(coalesce(sum(n) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in k)}), 0) AS BIGINT) AS null_key_rows,
           (count(*) FILTER (WHERE n > 1) = 0
            AND coalesce(sum(n) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in k)}), 0) = 0) AS is_unique
        FROM (SELECT {", ".join(k)}, count(*) AS n FROM {t} GROUP BY ALL)"""
    for t, k in KEY_CHECKS
)


def discover_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every smallest column set that could be the replication key of a source table; NULL where there is none."""
    run = new_run_dir(spark, "keys")

    def search(name: str) -> list[tuple[str, str | None, int]]:
        keys = keycheck.discover_keys(table(spark, root, name), f"{run}/{name}")
        return [(name, ",".join(k), len(k)) for k in keys] or [(name, None, 0)]

    with ThreadPoolExecutor(max_workers=3) as pool:
        found = [row for rows in pool.map(search, SOURCE_TABLES) for row in rows]
    return spark.createDataFrame(found, "table_name string, key_columns string, column_count int")


def changed_since(
    spark: SparkSession,
    root: str,
    cursor_before: str = "2026-01-01T00:00:00",
    upto_before: str = "2026-04-01T00:00:00",
) -> DataFrame:
    """card_account rows passing a cursor in the strict and the inclusive form, bounded by a mark.

    Cursor and mark are the latest values before the two instants, as cycles at those times would have stored them.
    """
    src = table(spark, root, "card_account").select("account_id", "created_on", "modified_on")
    cols = ["created_on", "modified_on"]

    def latest(before: str) -> Column:
        return F.greatest(*[F.max(F.when(F.col(c) < ntz(before), F.col(c))) for c in cols])

    cursor, upto = src.agg(latest(cursor_before), latest(upto_before)).first()
    if upto is None:  # no value lies before the mark's instant, so none can pass
        src = src.where(F.lit(False))
    strict = src.where(passes_cursor(cols, cursor, False, upto)).select(F.lit("strict").alias("form"), "*")
    inclusive = src.where(passes_cursor(cols, cursor, True, upto)).select(F.lit("inclusive").alias("form"), "*")
    return strict.unionByName(inclusive)


CHANGED_SINCE_SQL = """
WITH stamps AS (SELECT created_on AS t FROM card_account UNION ALL SELECT modified_on FROM card_account),
marks AS (SELECT max(t) FILTER (WHERE t < TIMESTAMP '2026-01-01') AS c, max(t) FILTER (WHERE t < TIMESTAMP '2026-04-01') AS u FROM stamps)
SELECT 'strict' AS form, account_id, created_on, modified_on FROM card_account, marks
WHERE ((c IS NULL OR created_on > c) AND created_on <= u) OR ((c IS NULL OR modified_on > c) AND modified_on <= u)
UNION ALL
SELECT 'inclusive', account_id, created_on, modified_on FROM card_account, marks
WHERE ((c IS NULL OR created_on >= c) AND created_on <= u) OR ((c IS NULL OR modified_on >= c) AND modified_on <= u)
"""
