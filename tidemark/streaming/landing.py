"""A streaming consumer of a landing zone.

File streams pick files up in arrival order, not batch order, and skip the
``_cursor.json`` files that publish a batch. The consumer therefore watches
the landing zone's notices folder only as a trigger: each micro-batch brings
the replica up to the last consecutive published batch through the landing
API, and rebuilds it when the landing zone was reloaded (a new generation).
The replica's pointer (generation and last applied batch) is the state, so a
restart, a repeated notice or notices out of order change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..context import Files
from ..pipeline.consumer import sync_replica
from ..sources.landing import LandingTable
from ..sources.replica import Replica
from .common import run_available

NOTICE_SCHEMA = "generation string, first long, last long"


def _writer(
    spark: SparkSession,
    table_dir: str,
    replica_dir: str,
    keys: Sequence[str],
    payload: Sequence[str],
    checkpoint: str,
    buckets: int | None,
):
    notices = LandingTable(spark, table_dir).notices_dir()
    Files(spark).mkdirs(notices)

    def sync(_notices: DataFrame, _epoch: int) -> None:
        sync_replica(spark, table_dir, replica_dir, keys, payload, buckets)

    stream = spark.readStream.schema(NOTICE_SCHEMA).json(notices)
    return stream.writeStream.foreachBatch(sync).option("checkpointLocation", checkpoint)


def start_landing_consumer(
    spark: SparkSession,
    table_dir: str,
    replica_dir: str,
    keys: Sequence[str],
    payload: Sequence[str],
    checkpoint: str,
    buckets: int | None = None,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start a consumer that keeps ``replica_dir`` current as batches are published."""
    writer = _writer(spark, table_dir, replica_dir, keys, payload, checkpoint, buckets)
    return writer.trigger(processingTime=processing_time).start()


def stream_landing_replica(
    spark: SparkSession,
    table_dir: str,
    replica_dir: str,
    keys: Sequence[str],
    payload: Sequence[str],
    checkpoint: str,
    buckets: int | None = None,
) -> DataFrame | None:
    """Run the consumer over every notice published so far; returns the replica
    (None while nothing has been published)."""
    run_available(_writer(spark, table_dir, replica_dir, keys, payload, checkpoint, buckets))
    rep = Replica(spark, replica_dir)
    return rep.read() if rep.current() else None
