"""Keep a replica current from landed change rows read as a stream.

Batches must be applied in number order, but they may land out of order,
twice, or split across micro-batches. The replica therefore keeps, for every
key it has ever seen, the batch and position of the change that decided it,
deletes included. A change counts only if it comes after that one, so rows may
arrive again or late without any record of what was received before.

Each micro-batch

1. writes its rows to a folder of its own, by batch number, and takes the
   numbers from the folder names;
2. finds ``k``, the highest batch number up to which every batch is present;
3. merges the rows of batches up to ``k`` into the replica, whose pointer
   records ``k``, the epoch, and in which epochs rows of batches above the gap wait.

The replica is stored by key bucket, so only buckets holding a changed key are
read and rewritten. What waits is as large as the open batches, however long the stream
has run: folders without waiting rows are removed by the run that wrote them.
Replaying an epoch that the pointer already records does nothing, so the
sink is idempotent across restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import Files
from ..functions.markers import DELETE, MARKER
from ..operators.changes import LAST_BATCH, invalid_changes, last_change_per_key, valid_changes
from ..sources.replica import Replica, bucket_count
from .common import file_stream, run_available

LAST_POS = "_last_pos"


class OrderedApply:
    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        keys: Sequence[str],
        payload: Sequence[str],
        batch: str = "batch_seq",
        pos: str = "row_pos",
        marker: str = "row_marker",
        buckets: int | None = None,
    ):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self.keys, self.payload = list(keys), list(payload)
        self.batch, self.pos, self.marker = batch, pos, marker
        self.replica = Replica(spark, f"{self.state}/replica", self.keys, buckets)
        self.received = f"{self.state}/received"
        self.files = Files(spark)
        self._written: set[int] = set()

    def _receive(self, df: DataFrame, epoch: int) -> set[int]:
        """Write a micro-batch's rows by batch number; returns the numbers."""
        folder = f"{self.received}/epoch={epoch}"
        rows = df.select(self.batch, self.pos, *self.keys, *self.payload, self.marker)
        rows.write.mode("overwrite").partitionBy(self.batch).parquet(folder)
        self._written.add(epoch)
        names = (name.rsplit("=", 1)[1] for name in self.files.list_names(folder) if "=" in name)
        return {int(n) for n in names if n.isdigit()}

    def _rows(self, places: list[tuple[int, int]]) -> DataFrame:
        """Received rows by (epoch, batch number), with the replica's own columns for their order."""
        paths = [f"{self.received}/epoch={e}/{self.batch}={b}" for e, b in places]
        rows = self.spark.read.option("basePath", self.received).parquet(*paths)
        return rows.select(
            *self.keys, *self.payload, F.col(self.batch).cast("long").alias(LAST_BATCH),
            F.col(self.pos).cast("long").alias(LAST_POS), F.col(self.marker).cast("int").alias(MARKER),
        )

    def _decide(self, changes: DataFrame) -> DataFrame:
        return last_change_per_key(changes, self.keys, self.payload, (LAST_BATCH, LAST_POS)).select(
            *self.keys, *self.payload, LAST_BATCH, LAST_POS, MARKER
        )

    def __call__(self, df: DataFrame, epoch: int) -> None:
        cur = self.replica.current() or {"version": 0, "last_batch": 0, "epoch": -1}
        if cur.get("epoch", -1) >= epoch:
            return
        waiting = {int(b): list(epochs) for b, epochs in cur.get("waiting", {}).items()}
        for b in self._receive(df, epoch):
            waiting.setdefault(b, []).append(epoch)
        last = int(cur.get("last_batch") or 0)
        while last + 1 in waiting:
            last += 1
        due = [(e, b) for b, epochs in waiting.items() if b <= last for e in epochs]
        waiting = {b: epochs for b, epochs in waiting.items() if b > last}
        progress = {"epoch": epoch, "waiting": waiting}
        if not due:
            self.replica.point(cur["version"], last, **progress)
        else:
            rows = self._rows(due)
            invalid_changes(rows).write.mode("overwrite").parquet(f"{self.state}/quarantine/epoch={epoch}")
            changes = valid_changes(rows)
            if cur["version"]:
                self.replica.update(changes.select(*self.keys), lambda old: self._decide(old.unionByName(changes)), last, **progress)
            else:
                self.replica.write(self._decide(changes), last, **progress)
        for done in self._written - {e for epochs in waiting.values() for e in epochs}:
            self.files.delete_own(f"{self.received}/epoch={done}")
            self._written.discard(done)

    def read(self) -> DataFrame:
        """The replica's rows: keys, payload and ``last_batch_seq``."""
        return self.replica.read().where(F.col(MARKER) != DELETE).select(*self.keys, *self.payload, LAST_BATCH)


def stream_apply(
    spark: SparkSession,
    source_path: str,
    state_dir: str,
    keys: Sequence[str],
    payload: Sequence[str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the ordered apply over everything landed so far; returns the replica.

    The replica is stored by key bucket, with the bucket count following the
    size of the landed rows when the replica is first written.
    """
    sink = OrderedApply(spark, state_dir, keys, payload, buckets=bucket_count(Files(spark).size(source_path)))
    stream = file_stream(spark, source_path, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{state_dir}/checkpoint"))
    cur = sink.replica.current()
    if not cur or not cur["version"]:
        empty = stream.schema
        return spark.createDataFrame([], empty).select(
            *keys, *payload, F.lit(None).cast("long").alias("last_batch_seq")
        )
    return sink.read()
