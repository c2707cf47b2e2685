"""Plan shape: filters reach the scan, no Python runs per row, hot keys are pre-aggregated."""

import os

import pytest
from tidemark.operators.extract import changed_since


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_is_pushed_to_the_scan(spark, data_root):
    src = spark.read.parquet(os.path.join(data_root, "sf0.001", "card_account.parquet"))
    p = plan(changed_since(src, ["created_on", "modified_on"], "2026-01-01 00:00:00", upto="2026-02-01 00:00:00"))
    assert "PushedFilters: [Or(" in p


@pytest.mark.parametrize("block", [1, 2, 3, 7, None])
def test_overtaking_counts_match_all_pairs(spark, block):
    import datetime as dt
    import random

    from pyspark.sql import functions as F

    from tidemark.plans.audits import overtaking_counts

    rng = random.Random(11 + (block or 0))
    t0 = dt.datetime(2026, 7, 1)
    # Made-up arrival times with many ties, so equal first arrivals straddle blocks.
    rows = [(b, t0 + dt.timedelta(minutes=rng.randrange(12))) for b in range(1, 41)]
    arrivals = spark.createDataFrame(rows, "batch_seq long, first_arrival timestamp_ntz")
    every = arrivals.withColumn("_x", F.lit(1))
    got = {r["batch_seq"]: r["overtaken_by"] for r in overtaking_counts(arrivals, every, block).collect()}
    want = {b: sum(1 for s, fs in rows if s > b and fs < fb) for b, fb in rows}
    assert {b: got.get(b, 0) for b in want} == want


@pytest.mark.parametrize("width", [1, 3, 1 << 20])
def test_running_max_and_sum_in_blocks(spark, width):
    import random

    from tidemark.functions.ordering import with_running_max, with_running_sum

    rng = random.Random(width)
    keys = sorted(rng.sample(range(-50, 200), 40))
    rows = [(k, rng.randrange(-9, 10)) for k in keys]
    df = spark.createDataFrame(rows, "k long, v long")
    got_max = {r["k"]: r["m"] for r in with_running_max(df, "k", "v", "m", width).collect()}
    got_sum = {r["k"]: r["s"] for r in with_running_sum(df, "k", "v", "s", width).collect()}
    run_max, run_sum = {}, {}
    best, total = None, 0
    for k, v in rows:
        best = v if best is None else max(best, v)
        total += v
        run_max[k], run_sum[k] = best, total
    assert got_max == run_max and got_sum == run_sum
