"""Replicas of tables without a key.

Such a table is append-only: no row replaces another, and equal rows all stay.
Each pass of the consumer writes the rows of its batches to a segment, a folder of
their own, and then replaces the ledger ``_ledger.json``, which lists the
segments and the batches in each. Nothing that is written is read or written again,
so a pass costs as much as its batches. A batch that the ledger holds is not
taken twice, and a pass that stops before its ledger leaves no row behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import Files
from ..functions.markers import INSERT, MARKER, marker_or_insert
from .landing import BATCH_SEQ, ROW_POS, BatchGapError


class AppendReplica:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = Files(spark)

    def ledger(self) -> dict | None:
        return self.files.read_json(f"{self.path}/_ledger.json")

    def last_batch(self, generation: str | None) -> int:
        """The newest batch held of a load generation; 0 if it has none."""
        ledger = self.ledger()
        if ledger is None or ledger["generation"] != generation or not ledger["segments"]:
            return 0
        return ledger["segments"][-1]["last"]

    def append(self, feed: DataFrame, first: int, last: int, generation: str | None = None) -> int:
        """Add the rows of batches ``first`` to ``last`` that are not held yet; returns the newest batch held.

        ``feed`` has ``_batch_seq``. A row that is no insert fails the pass, since nothing
        tells which row it means, and so does a batch that leaves a gap. A new
        generation starts over without the old one's rows.
        """
        held = self.last_batch(generation)
        if first > held + 1:
            raise BatchGapError(f"batches {held + 1} to {first - 1} are missing in {self.path}")
        if last <= held:
            return held
        marker = marker_or_insert(MARKER) if MARKER in feed.columns else F.lit(INSERT)
        refused = F.raise_error(F.lit("a table without a key takes inserts only")).cast("boolean")
        rows = feed.where((F.col(BATCH_SEQ) > held) & (F.col(BATCH_SEQ) <= last)).where(F.when(marker == INSERT, True).otherwise(refused))
        folder = f"segments/{last:020d}-{uuid.uuid4().hex}"
        rows.drop(MARKER, ROW_POS).write.parquet(f"{self.path}/{folder}")
        before = self.ledger()["segments"] if held else []
        self.files.write_json(
            f"{self.path}/_ledger.json",
            {"generation": generation, "segments": [*before, {"first": held + 1, "last": last, "folder": folder}]},
        )
        return last

    def read(self) -> DataFrame:
        """All rows, with the batch that brought each in ``_batch_seq``; a column that a batch lacked is NULL."""
        folders = [f"{self.path}/{s['folder']}" for s in self.ledger()["segments"]]
        return self.spark.read.option("mergeSchema", "true").parquet(*folders)
