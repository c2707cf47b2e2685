"""Approximate monitoring queries: fixed-size sketches instead of exact distincts or sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cdc
from ..operators.keycheck import approx_check_keys as approx_keys
from .common import table


def approx_distinct_changed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Per commit day: exact distinct changes and a HyperLogLog++ estimate of accounts changed."""
    changes = cdc.changes_only(table(spark, root, "account_cdc"))
    return changes.groupBy(F.to_date("commit_time").alias("commit_day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.approx_count_distinct("account_id", 0.01).cast("double").alias("est_accounts"),
    )


def approx_update_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per transaction type: quantiles of the delay from creation to modification."""
    txn = table(spark, root, "card_txn").where(
        F.col("created_on").isNotNull() & F.col("modified_on").isNotNull() & (F.col("modified_on") >= F.col("created_on"))
    )
    lag = F.expr("timestampdiff(MICROSECOND, created_on, modified_on)") / F.lit(1e6)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], 10000)
    return (
        txn.groupBy("txn_type_id")
        .agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
        .select("txn_type_id", "row_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_hot_keys(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Merchants holding at least ``threshold`` of all transactions.

    The per-merchant count is a partial aggregate (each task sends one row per
    merchant it saw, so even a merchant with a third of all rows costs one row
    per task), which makes the shares exact at the price of an estimate.
    """
    txn = table(spark, root, "card_txn")
    total = txn.count()
    if total == 0:
        return spark.createDataFrame([], "merchant_id bigint, est_share double")
    counted = txn.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= F.lit(threshold * total)).select(
        "merchant_id", (F.col("n") / F.lit(float(total))).alias("est_share")
    )


def approx_check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Exact row counts and estimated distinct key counts for very large tables."""
    checks = [
        ("card_txn", ["txn_id"]),
        ("card_txn", ["card_id"]),
        ("merchant_feed", ["zone", "merchant_id"]),
        ("account_cdc", ["account_id"]),
    ]
    out = None
    for name, keys in checks:
        one = approx_keys(table(spark, root, name), keys).select(
            F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "*"
        )
        out = one if out is None else out.unionByName(one)
    return out
