"""Reports on the replicated tables and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefmt import month_start
from .common import table

MONEY = "decimal(28,2)"


def clean_currency(col: str = "currency_code"):
    return F.upper(F.trim(F.col(col)))


def merchant_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per merchant and currency, with the merchant's name.

    Transactions are aggregated first (partial aggregation absorbs the hot
    merchants), and only the per-day totals are joined to the merchant table.
    """
    txn = table(spark, root, "card_txn").where(F.col("created_on").isNotNull())
    daily = txn.groupBy("merchant_id", F.to_date("created_on").alias("sale_date"), clean_currency().alias("currency")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(MONEY).alias("total_amount"),
        F.count_if(F.col("amount") < 0).alias("refund_count"),
    )
    merchants = table(spark, root, "merchant").select("merchant_id", "merchant_name")
    return daily.join(merchants, "merchant_id", "left").select(
        "merchant_id", "sale_date", "currency", "merchant_name", "txn_count", "total_amount", "refund_count"
    )


def category_spend_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend per merchant category and currency, with distinct cards used.

    Transactions are first reduced per (merchant, month, currency, card), so
    the join to merchants moves partial rows instead of every transaction.
    """
    txn = table(spark, root, "card_txn").where(F.col("created_on").isNotNull())
    per_card = txn.groupBy(
        "merchant_id", month_start("created_on").alias("month_start"), clean_currency().alias("currency"), "card_id"
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt"))
    merchants = table(spark, root, "merchant").select("merchant_id", "category_code")
    joined = per_card.join(merchants, "merchant_id", "left")
    return joined.groupBy("category_code", "month_start", "currency").agg(
        F.sum("_n").cast("long").alias("txn_count"),
        F.sum("_amt").cast(MONEY).alias("total_amount"),
        F.count_distinct("card_id").alias("distinct_cards"),
    )


def account_payments_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payments received per card account."""
    pay = table(spark, root, "card_payment")
    return pay.groupBy("account_id", month_start("created_on").alias("month_start")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast(MONEY).alias("paid_total"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.max("paid_on").alias("last_paid_on"),
        F.count_distinct(F.upper(F.trim(F.col("method")))).alias("methods"),
    )


def spend_by_card_type(spark: SparkSession, root: str) -> DataFrame:
    """Transaction count and amount per card type and network.

    Transactions are reduced per card first; the per-card rows are joined to
    cards, and the per-type totals to the card type table.
    """
    per_card = table(spark, root, "card_txn").groupBy("card_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt")
    )
    cards = table(spark, root, "card").select("card_id", "card_type_id")
    types = table(spark, root, "card_type").select("card_type_id", "description", "network")
    typed = per_card.join(cards, "card_id", "left")
    per_type = typed.groupBy("card_type_id").agg(
        F.sum("_n").cast("long").alias("txn_count"),
        F.sum("_amt").cast(MONEY).alias("total_amount"),
        F.count(F.lit(1)).alias("cards"),
    )
    # Both sides are one row per card type; Spark's size-checked join choice broadcasts them.
    return per_type.join(types, "card_type_id", "left").select(
        "card_type_id", "description", "network", "txn_count", "total_amount", "cards"
    )


SNAP_COMPARED = ["full_name", "email", "phone", "city", "segment", "created_on"]


def snapshot_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change counts between consecutive full snapshots.

    Each row is paired with its own cardholder's row in the previous
    snapshot by a full outer join on (cardholder_id, previous snap date); the
    previous date comes from the small table of distinct snapshot dates.
    """
    snaps = table(spark, root, "cardholder_snap")
    dates = snaps.select("snap_date").distinct()
    prev = dates.select(
        "snap_date", F.lag("snap_date").over(Window.orderBy("snap_date")).alias("prev_date")
    ).where(F.col("prev_date").isNotNull())
    new = snaps.join(F.broadcast(prev), "snap_date").select(
        F.col("cardholder_id").alias("_k"), F.col("snap_date").alias("_d"), F.col("prev_date").alias("_p"),
        *[F.col(c).alias("_n_" + c) for c in SNAP_COMPARED], F.lit(True).alias("_in_new"),
    )
    old = snaps.join(F.broadcast(prev.withColumnRenamed("snap_date", "_next").withColumnRenamed("prev_date", "snap_date")), "snap_date").select(
        F.col("cardholder_id").alias("_ok"), F.col("_next").alias("_od"), F.col("snap_date").alias("_op"),
        *[F.col(c).alias("_o_" + c) for c in SNAP_COMPARED], F.lit(True).alias("_in_old"),
    )
    j = new.join(old, (new["_k"] == old["_ok"]) & (new["_d"] == old["_od"]), "full_outer")
    both = F.col("_in_new").isNotNull() & F.col("_in_old").isNotNull()

    def differs(c):
        return ~F.col("_o_" + c).eqNullSafe(F.col("_n_" + c))

    any_diff = F.lit(False)
    for c in SNAP_COMPARED:
        any_diff = any_diff | differs(c)
    cosmetic = differs("full_name") & F.lower(F.trim(F.col("_o_full_name"))).eqNullSafe(
        F.lower(F.trim(F.col("_n_full_name")))
    )
    return j.groupBy(F.coalesce(F.col("_d"), F.col("_od")).alias("snap_date")).agg(
        F.count_if(F.col("_in_old").isNull()).alias("inserted"),
        F.count_if(F.col("_in_new").isNull()).alias("deleted"),
        F.count_if(both & any_diff).alias("updated"),
        *[
            F.count_if(both & differs(c)).alias(f"{c.replace('full_', '')}_changed")
            for c in ["full_name", "email", "phone", "city", "segment"]
        ],
        F.count_if(both & cosmetic).alias("cosmetic_name_changes"),
    )


# Reference SQL for the reports.
MERCHANT_DAILY_SALES_SQL = """
SELECT t.merchant_id, CAST(t.created_on AS DATE) AS sale_date, upper(trim(t.currency_code)) AS currency,
       any_value(m.merchant_name) AS merchant_name, count(*) AS txn_count,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount, count(*) FILTER (WHERE t.amount < 0) AS refund_count
FROM card_txn t LEFT JOIN merchant m ON t.merchant_id = m.merchant_id
WHERE t.created_on IS NOT NULL GROUP BY 1, 2, 3
"""

CATEGORY_SPEND_MONTHLY_SQL = """
SELECT m.category_code, CAST(date_trunc('month', t.created_on) AS DATE) AS month_start, upper(trim(t.currency_code)) AS currency,
       count(*) AS txn_count, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount, count(DISTINCT t.card_id) AS distinct_cards
FROM card_txn t LEFT JOIN merchant m ON t.merchant_id = m.merchant_id
WHERE t.created_on IS NOT NULL GROUP BY 1, 2, 3
"""

ACCOUNT_PAYMENTS_MONTHLY_SQL = """
SELECT account_id, CAST(date_trunc('month', created_on) AS DATE) AS month_start, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(28,2)) AS paid_total, count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
       max(paid_on) AS last_paid_on, count(DISTINCT upper(trim(method))) AS methods
FROM card_payment GROUP BY 1, 2
"""

SPEND_BY_CARD_TYPE_SQL = """
SELECT c.card_type_id, any_value(ct.description) AS description, any_value(ct.network) AS network,
       count(*) AS txn_count, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount, count(DISTINCT t.card_id) AS cards
FROM card_txn t LEFT JOIN card c ON t.card_id = c.card_id LEFT JOIN card_type ct ON c.card_type_id = ct.card_type_id
GROUP BY 1
"""

SNAPSHOT_CHANGE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT snap_date FROM cardholder_snap),
p AS (SELECT snap_date, lag(snap_date) OVER (ORDER BY snap_date) AS prev FROM d),
n AS (SELECT s.*, p.snap_date AS day FROM cardholder_snap s JOIN p ON s.snap_date = p.snap_date WHERE p.prev IS NOT NULL),
o AS (SELECT s.*, p.snap_date AS day FROM cardholder_snap s JOIN p ON s.snap_date = p.prev),
j AS (SELECT coalesce(n.day, o.day) AS day, o.cardholder_id IS NOT NULL AND n.cardholder_id IS NOT NULL AS both_days,
             o.cardholder_id IS NULL AS ins, n.cardholder_id IS NULL AS del,
             o.full_name IS DISTINCT FROM n.full_name AS name_d, o.email IS DISTINCT FROM n.email AS email_d,
             o.phone IS DISTINCT FROM n.phone AS phone_d, o.city IS DISTINCT FROM n.city AS city_d,
             o.segment IS DISTINCT FROM n.segment AS segment_d, o.created_on IS DISTINCT FROM n.created_on AS created_d,
             lower(trim(o.full_name)) IS NOT DISTINCT FROM lower(trim(n.full_name)) AS same_folded
      FROM n FULL OUTER JOIN o ON n.day = o.day AND n.cardholder_id = o.cardholder_id)
SELECT day AS snap_date, count(*) FILTER (WHERE ins) AS inserted, count(*) FILTER (WHERE del) AS deleted,
       count(*) FILTER (WHERE both_days AND (name_d OR email_d OR phone_d OR city_d OR segment_d OR created_d)) AS updated,
       count(*) FILTER (WHERE both_days AND name_d) AS name_changed,
       count(*) FILTER (WHERE both_days AND email_d) AS email_changed,
       count(*) FILTER (WHERE both_days AND phone_d) AS phone_changed,
       count(*) FILTER (WHERE both_days AND city_d) AS city_changed,
       count(*) FILTER (WHERE both_days AND segment_d) AS segment_changed,
       count(*) FILTER (WHERE both_days AND name_d AND same_folded) AS cosmetic_name_changes
FROM j GROUP BY day
"""
