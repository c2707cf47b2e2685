"""Helpers shared by the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table, register_tables

# Tables of the card-payment source database and of what replication produces.
SOURCE_TABLES = (
    "card_txn",
    "card",
    "card_account",
    "card_payment",
    "merchant",
    "card_type",
    "cardholder_snap",
    "account_cdc",
    "merchant_feed",
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def with_source_views(spark: SparkSession, root: str) -> None:
    """Register the source tables so that stored base queries can run."""
    register_tables(spark, root, SOURCE_TABLES)
