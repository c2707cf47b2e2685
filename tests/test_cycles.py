"""Spec-driven cycles across several rounds, in every mode, on small made-up tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.context import Files
from tidemark.pipeline.cycles import full_load
from tidemark.pipeline.cycles import sync_late_commits
from tidemark.sources.landing import LandingTable

T0 = dt.datetime(2026, 1, 1)
SRC = "k long, v string, created_on timestamp_ntz, modified_on timestamp_ntz"


def test_rows_that_commit_behind_the_cursor_are_sent_once(spark, scratch, monkeypatch):
    day = [T0 + dt.timedelta(days=k) for k in range(12)]
    shown = [[(1, "a", day[5], None), (2, "b", None, None)]]
    shown.append([*shown[0], (3, "late", day[4], None), (4, "undated", None, None)])
    shown.append([(1, "a2", day[5], day[6]), *shown[1][1:], (5, "e", day[6], None)])
    shown.append(shown[2])

    def cycle(rows):
        source = spark.createDataFrame(rows, SRC)
        return sync_late_commits(spark, source, f"{scratch}/t", ["k"], ["created_on", "modified_on"], dt.timedelta(days=2))

    for n, rows in enumerate(shown):
        if n:
            with monkeypatch.context() as stopped:
                stopped.setattr(Files, "create_new", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
                with pytest.raises(OSError, match="stopped"):
                    cycle(rows)
        assert cycle(rows).batch == n + 1
    feed = LandingTable(spark, f"{scratch}/t").read_batches()
    got = sorted((r["_batch_seq"], r.k, r["__rowMarker__"]) for r in feed.collect())
    assert got == [(1, 1, 0), (1, 2, 0), (2, 3, 0), (2, 4, 0), (3, 1, 1), (3, 5, 0)]


LOG = "start_lsn binary, seqval binary, operation int, k long, v string, commit_time timestamp_ntz"


def lsn(n):
    return bytearray(n.to_bytes(10, "big"))


def test_a_failed_reload_leaves_the_table_readable(spark, scratch):
    good = spark.createDataFrame([(1, "a")], "k long, v string")
    full_load(spark, good, f"{scratch}/t", ["k"])
    with pytest.raises(Exception, match="broken source"):
        full_load(spark, good.withColumn("v", F.raise_error(F.lit("broken source"))), f"{scratch}/t", ["k"])
    assert LandingTable(spark, f"{scratch}/t").read_batches().count() == 1
