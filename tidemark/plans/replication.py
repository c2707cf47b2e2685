"""Replication jobs over the card-payment source tables.

Each job reads its tables from a folder, runs one replication step of the
library against a fresh landing folder on the shared filesystem, and returns
what a consumer reads back (the published batch) or the step's report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import new_run_dir
from ..functions.markers import MARKER
from ..operators import cdc
from ..pipeline.cycles import (
    full_load,
    join_cycle,
    log_cycle,
    run_project,
    snapshot_cycle,
    spec_cycle,
    spec_dir,
    sync_timestamp,
)
from ..pipeline.specs import TableSpec, load_specs, validate_spec, validate_specs
from ..sources.landing import LandingTable
from .common import table, with_source_views

AUDIT = ("created_on", "modified_on")


def _read_batch(spark: SparkSession, table_dir: str, number: int | None) -> DataFrame | None:
    if number is None:
        return None
    return LandingTable(spark, table_dir).read_batch(number)


def full_load_table(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """First load of card_txn: unmarked batch 1, key descriptor, starting cursor."""
    landing = landing or new_run_dir(spark, "full-load")
    table_dir = f"{landing}/card_txn"
    res = full_load(spark, table(spark, root, "card_txn"), table_dir, ["txn_id"], AUDIT)
    return _read_batch(spark, table_dir, res.batch)


def reload_table(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Restart card_account from scratch: a new generation whose batch 1 is a full snapshot.

    A folder that holds nothing yet is loaded first, so that there are batches and a cursor to discard.
    """
    landing = landing or new_run_dir(spark, "reload")
    table_dir, accounts = f"{landing}/card_account", table(spark, root, "card_account")
    if not LandingTable(spark, table_dir).published():
        full_load(spark, accounts, table_dir, ["account_id"], AUDIT)
    res = full_load(spark, accounts, table_dir, ["account_id"], AUDIT)
    return _read_batch(spark, table_dir, res.batch)


def _spec(spark: SparkSession, root: str, spec_id: int) -> TableSpec:
    with_source_views(spark, root)
    specs = [s for s in load_specs(table(spark, root, "sync_control")) if s.spec_id == spec_id]
    if not specs:
        raise KeyError(f"no spec {spec_id} in the control table")
    return specs[0]


def full_load_join_query(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Replicate a query: batch 1 of the spec whose base query joins transactions to merchants."""
    spec = _spec(spark, root, 8)
    reason = validate_spec(spark, spec)
    if reason is not None:
        raise ValueError(f"spec {spec.spec_id} cannot run: {reason}")
    landing = landing or new_run_dir(spark, "join-query")
    table_dir = spec_dir(spec, landing)
    res = full_load(spark, spark.sql(spec.base_query), table_dir, spec.keys, spec.timestamp_keys)
    return _read_batch(spark, table_dir, res.batch)


def sync_join_query(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Next cycle of that join, cursor 2026-04-01, batch 2: rows that changed through the transaction or its merchant."""
    state = {"next_file_sequence": 2, "cursor": "2026-04-01T00:00:00.0000000"}
    res = join_cycle(spark, _spec(spark, root, 8), landing or new_run_dir(spark, "join-cycle"), {"merchant": AUDIT}, state)
    return _read_batch(spark, res.table_dir, res.batch)


def sync_cdc_first_cycle(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """First cycle of the log-based spec: its newest-position query, then its full query as batch 1."""
    spec = _spec(spark, root, 15)
    landing = landing or new_run_dir(spark, "cdc-first")
    res = spec_cycle(spark, spec, landing, state={"next_file_sequence": 1, "cursor": None})
    return _read_batch(spark, res.table_dir, res.batch)


def sync_audit_timestamps(
    spark: SparkSession, root: str, cursor: str = "2026-03-01T00:00:00", number: int = 2, landing: str | None = None
) -> DataFrame:
    """One strict audit-column cycle of card_txn after the stored cursor, as batch 2."""
    landing = landing or new_run_dir(spark, "audit-cycle")
    table_dir = f"{landing}/card_txn"
    src = table(spark, root, "card_txn")
    res = sync_timestamp(spark, src, table_dir, ["txn_id"], AUDIT, "audit", False, cursor=cursor, number=number)
    out = _read_batch(spark, table_dir, res.batch)
    if out is None:
        out = src.limit(0).withColumn(MARKER, F.lit(0).cast("int"))
    return out


def _control_cycle(spark: SparkSession, root: str, spec_id: int, cursor: str, number: int, landing: str | None) -> DataFrame:
    spec = _spec(spark, root, spec_id)
    landing = landing or new_run_dir(spark, f"spec-{spec_id}")
    res = spec_cycle(spark, spec, landing, state={"next_file_sequence": number, "cursor": cursor})
    return _read_batch(spark, res.table_dir, res.batch)


def sync_condition_timestamps(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Control-table cycle in mode condition for card_txn (spec 1), cursor 2026-03-01, batch 2."""
    return _control_cycle(spark, root, 1, "2026-03-01T00:00:00.0000000", 2, landing)


def sync_only_insert(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Control-table cycle in mode only_insert for card_payment (spec 4), cursor 2026-05-01, batch 2."""
    return _control_cycle(spark, root, 4, "2026-05-01T00:00:00.0000000", 2, landing)


SNAPSHOT_COMPARED = ("full_name", "email", "phone", "city", "segment", "created_on")


def sync_snapshot_comparison(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Mode comparation: the changes from the 2026-06-27 to the 2026-06-28 cardholder snapshot."""
    snaps = table(spark, root, "cardholder_snap")
    old = snaps.where(F.col("snap_date") == F.lit("2026-06-27").cast("date"))
    new = snaps.where(F.col("snap_date") == F.lit("2026-06-28").cast("date"))
    landing = landing or new_run_dir(spark, "comparison")
    res = snapshot_cycle(spark, new, f"{landing}/cardholder", ["cardholder_id"], list(SNAPSHOT_COMPARED), previous=old)
    return _read_batch(spark, res.table_dir, res.batch)


ACCOUNT_PAYLOAD = ("cardholder_id", "credit_limit", "balance", "status")


def _log_cycle(spark: SparkSession, root: str, net: bool, landing: str | None) -> DataFrame:
    log = table(spark, root, "account_cdc")
    stored = cdc.first_position_at_or_after(log, "2026-01-01 00:00:00")
    landing = landing or new_run_dir(spark, "log-cycle")
    out, _ = log_cycle(spark, log, f"{landing}/card_account", ["account_id"], ACCOUNT_PAYLOAD, stored, net=net)
    return out


def sync_cdc_net(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Log-based cycle with net changes per account after the stored position."""
    return _log_cycle(spark, root, True, landing)


def sync_cdc_all(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Log-based cycle publishing every change in log order, without netting."""
    return _log_cycle(spark, root, False, landing)


def sync_cdc_composite_key(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Log-based cycle for a list of accounts by status: an account that changes its status leaves one key and takes another."""
    log = table(spark, root, "account_cdc")
    stored = cdc.first_position_at_or_after(log, "2026-01-01 00:00:00")
    landing = landing or new_run_dir(spark, "composite-key")
    keys, payload = ["status", "account_id"], ["cardholder_id", "credit_limit", "balance"]
    out, _ = log_cycle(spark, log, f"{landing}/account_by_status", keys, payload, stored, keys_change=True)
    return out


def validate_sync_specs(spark: SparkSession, root: str) -> DataFrame:
    """Whether each control-table spec can run, with the first reason it cannot."""
    with_source_views(spark, root)
    return validate_specs(spark, load_specs(table(spark, root, "sync_control")))


def sync_project(spark: SparkSession, root: str, project: str = "cards", landing: str | None = None) -> DataFrame:
    """First replication round of every spec of a project, each published into its own folder."""
    with_source_views(spark, root)
    specs = load_specs(table(spark, root, "sync_control"), project)
    landing = landing or new_run_dir(spark, f"project-{project}")
    report = run_project(spark, specs, landing, first_round=True)
    return report.select("spec_id", "query_name", "status", "batch_seq", "row_count", "cursor_text")


TXN_PAYLOAD = (
    "card_id", "merchant_id", "txn_type_id", "txn_status_id", "currency_code",
    "amount", "description", "created_on", "modified_on",
)


def totals_by_status_after_sync(replica: DataFrame, source: DataFrame, cursor: str) -> DataFrame:
    """Apply one strict audit-column extract of ``source`` onto ``replica`` by
    txn_id, then report count and exact total amount per transaction status."""
    from ..functions.timefmt import parse_cursor
    from ..operators.changes import apply_changes
    from ..operators.extract import changed_since, mark_by_modified

    extract = mark_by_modified(changed_since(source, AUDIT, parse_cursor(cursor)))
    changes = extract.withColumn("_batch_seq", F.lit(1).cast("long")).withColumn("_row_pos", F.lit(0).cast("long"))
    target = replica.withColumn("last_batch_seq", F.lit(0).cast("long"))
    final = apply_changes(target, changes, ["txn_id"], list(TXN_PAYLOAD))
    return final.groupBy("txn_status_id").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast("decimal(28,2)").alias("total_amount")
    )


# Reference SQL for the replication jobs, over the source tables.
FULL_LOAD_TABLE_SQL = "SELECT * FROM card_txn"
RELOAD_TABLE_SQL = "SELECT * FROM card_account"
SYNC_CDC_FIRST_CYCLE_SQL = "SELECT * FROM card_account"

SYNC_AUDIT_TIMESTAMPS_SQL = """
SELECT *, CAST(CASE WHEN modified_on IS NULL THEN 0 ELSE 1 END AS INTEGER) AS __rowMarker__ FROM card_txn
WHERE created_on > TIMESTAMP '2026-03-01' OR modified_on > TIMESTAMP '2026-03-01'
"""

SYNC_CONDITION_TIMESTAMPS_SQL = """
SELECT *, CAST(CASE WHEN modified_on IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS __rowMarker__ FROM card_txn
WHERE created_on >= TIMESTAMP '2026-03-01' OR modified_on >= TIMESTAMP '2026-03-01'
"""

SYNC_ONLY_INSERT_SQL = """
SELECT *, CAST(0 AS INTEGER) AS __rowMarker__ FROM card_payment WHERE created_on >= TIMESTAMP '2026-05-01'
"""

FULL_LOAD_JOIN_QUERY_SQL = """
SELECT t.txn_id, t.amount, t.currency_code, t.created_on, t.modified_on, m.merchant_name, m.category_code
FROM card_txn t JOIN merchant m ON t.merchant_id = m.merchant_id
"""

SYNC_SNAPSHOT_COMPARISON_SQL = """
WITH o AS (SELECT * FROM cardholder_snap WHERE snap_date = DATE '2026-06-27'),
n AS (SELECT * FROM cardholder_snap WHERE snap_date = DATE '2026-06-28')
SELECT coalesce(n.cardholder_id, o.cardholder_id) AS cardholder_id,
       n.full_name, n.email, n.phone, n.city, n.segment, n.created_on,
       CAST(CASE WHEN o.cardholder_id IS NULL THEN 0 WHEN n.cardholder_id IS NULL THEN 2 ELSE 1 END AS INTEGER) AS __rowMarker__
FROM o FULL OUTER JOIN n ON o.cardholder_id = n.cardholder_id
WHERE o.cardholder_id IS NULL OR n.cardholder_id IS NULL
   OR o.full_name IS DISTINCT FROM n.full_name OR o.email IS DISTINCT FROM n.email OR o.phone IS DISTINCT FROM n.phone
   OR o.city IS DISTINCT FROM n.city OR o.segment IS DISTINCT FROM n.segment OR o.created_on IS DISTINCT FROM n.created_on
"""

_STORED = "(SELECT min(start_lsn) FROM account_cdc WHERE commit_time >= TIMESTAMP '2026-01-01')"

SYNC_CDC_NET_SQL = f"""
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM account_cdc)
           WHERE operation IN (1, 2, 4) AND start_lsn > {_STORED}),
f AS (SELECT account_id,
             arg_min(operation, (start_lsn, seqval)) AS first_op, arg_max(operation, (start_lsn, seqval)) AS last_op,
             arg_max(cardholder_id, (start_lsn, seqval)) AS cardholder_id, arg_max(credit_limit, (start_lsn, seqval)) AS credit_limit,
             arg_max(balance, (start_lsn, seqval)) AS balance, arg_max(status, (start_lsn, seqval)) AS status
      FROM c GROUP BY account_id)
SELECT account_id,
       CASE WHEN last_op <> 1 THEN cardholder_id END AS cardholder_id,
       CASE WHEN last_op <> 1 THEN credit_limit END AS credit_limit,
       CASE WHEN last_op <> 1 THEN balance END AS balance,
       CASE WHEN last_op <> 1 THEN status END AS status,
       CAST(CASE WHEN first_op = 2 THEN 0 WHEN last_op <> 1 THEN 1 ELSE 2 END AS INTEGER) AS __rowMarker__
FROM f WHERE NOT (first_op = 2 AND last_op = 1)
"""

SYNC_CDC_ALL_SQL = f"""
SELECT row_number() OVER (ORDER BY start_lsn, seqval) AS change_pos, start_lsn, seqval, account_id,
       CASE WHEN operation <> 1 THEN cardholder_id END AS cardholder_id,
       CASE WHEN operation <> 1 THEN credit_limit END AS credit_limit,
       CASE WHEN operation <> 1 THEN balance END AS balance,
       CASE WHEN operation <> 1 THEN status END AS status,
       CAST(CASE operation WHEN 2 THEN 0 WHEN 4 THEN 1 ELSE 2 END AS INTEGER) AS __rowMarker__
FROM (SELECT DISTINCT * FROM account_cdc) WHERE operation IN (1, 2, 4) AND start_lsn > {_STORED}
"""

SYNC_CDC_COMPOSITE_KEY_SQL = f"""
WITH r AS (SELECT *, first_value(operation) OVER k AS first_op,
                  row_number() OVER (PARTITION BY status, account_id ORDER BY start_lsn DESC, seqval DESC, operation DESC) AS back
           FROM (SELECT DISTINCT * FROM account_cdc) WHERE operation IN (1, 2, 3, 4) AND start_lsn > {_STORED}
           WINDOW k AS (PARTITION BY status, account_id ORDER BY start_lsn, seqval, operation))
SELECT status, account_id,
       CASE WHEN operation IN (2, 4) THEN cardholder_id END AS cardholder_id,
       CASE WHEN operation IN (2, 4) THEN credit_limit END AS credit_limit,
       CASE WHEN operation IN (2, 4) THEN balance END AS balance,
       CAST(CASE WHEN operation IN (1, 3) THEN 2 WHEN first_op IN (1, 3) THEN 1 ELSE 0 END AS INTEGER) AS __rowMarker__
FROM r WHERE back = 1 AND (first_op IN (1, 3) OR operation IN (2, 4))
"""

SYNC_JOIN_QUERY_SQL = """
WITH j AS (SELECT t.txn_id, t.amount, t.currency_code, t.created_on, t.modified_on, m.merchant_name, m.category_code,
                  coalesce(t.created_on >= TIMESTAMP '2026-04-01', false) OR coalesce(t.modified_on >= TIMESTAMP '2026-04-01', false) AS own,
                  coalesce(m.created_on >= TIMESTAMP '2026-04-01', false) OR coalesce(m.modified_on >= TIMESTAMP '2026-04-01', false) AS other
           FROM card_txn t JOIN merchant m ON t.merchant_id = m.merchant_id)
SELECT txn_id, amount, currency_code, created_on, modified_on, merchant_name, category_code,
       CAST(CASE WHEN NOT own THEN 4 WHEN modified_on IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS __rowMarker__
FROM j WHERE own OR other
"""
