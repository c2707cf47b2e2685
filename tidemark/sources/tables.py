"""Source relations: tables and arbitrary queries over them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row and column of a source table stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def register_tables(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    """Expose source tables as temporary views so that stored SQL can run on them."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def read_query(spark: SparkSession, base_query: str) -> DataFrame:
    """Any SQL query as a replication source. Later steps treat it as a subquery,
    so Catalyst pushes their filters and projections into it."""
    return spark.sql(base_query)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """A table or query of a source database read over JDBC.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one. A ``query`` is sent as a
    subquery, so the database runs the source's own SQL (joins, projections)
    and Spark pushes later filters into it.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        reader = reader.option("dbtable", f"({query}) src")
    elif table is not None:
        reader = reader.option("dbtable", table)
    else:
        raise ValueError("give a table or a query")
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs bounds and a partition count")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(int(num_partitions)))
        )
    return reader.load()
