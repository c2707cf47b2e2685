"""Streaming jobs over landed rows and source rows: de-duplication and continuous extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.markers import MARKER
from ..operators.extract import mark_by_modified
from ..sources.landing import LandingTable
from .common import file_stream, run_available


def stream_dedupe(
    spark: SparkSession,
    source_path: str,
    out_dir: str,
    identity: Sequence[str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pass rows through once: a row whose identity columns were seen before is dropped.

    The seen identities live in the checkpointed state store (use the RocksDB
    provider for large state), and the file sink commits each epoch once, so
    restarts neither drop nor repeat output.
    """
    stream = file_stream(spark, source_path, max_files_per_trigger)
    run_available(
        stream.dropDuplicates(list(identity))
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/rows")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    return spark.read.parquet(f"{out_dir}/rows")


class BatchPublisher:
    """Publish each non-empty micro-batch as the next numbered change batch.

    The epoch is stored with the batch's cursor; an epoch that was already
    published (a retry after a crash) is skipped, so numbers have no gaps and
    no rows are published twice.
    """

    def __init__(self, spark: SparkSession, table_dir: str, keys: Sequence[str], modified_col: str = "modified_on"):
        self.table = LandingTable(spark, table_dir)
        self.keys = list(keys)
        self.modified_col = modified_col

    def __call__(self, df: DataFrame, epoch: int) -> None:
        self.table.ensure_descriptor(self.keys)
        last = self.table.last_cursor() or {}
        if last.get("epoch", -1) >= epoch:
            return
        marked = mark_by_modified(df, self.modified_col)
        self.table.publish(marked, cursor_max_of="created_on", skip_empty=True, extra={"epoch": epoch})


def stream_extract(
    spark: SparkSession,
    source_path: str,
    table_dir: str,
    keys: Sequence[str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Publish new source rows continuously; returns all published rows with their batch numbers."""
    sink = BatchPublisher(spark, table_dir, keys)
    stream = file_stream(spark, source_path, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{table_dir}/_checkpoint"))
    lt = LandingTable(spark, table_dir)
    feed = lt.read_batches(0)
    cols = [c for c in stream.columns] + [MARKER]
    if feed is None:
        return spark.createDataFrame([], stream.schema).withColumn(MARKER, F.lit(0).cast("int")).withColumn(
            "_batch_seq", F.lit(None).cast("long")
        )
    return feed.select(*cols, "_batch_seq")
