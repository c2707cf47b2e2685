"""Streaming consumers: out-of-order landing, redelivery and restarts."""

import datetime as dt

from pyspark.sql import functions as F
from tidemark.operators.changes import replay
from tidemark.streaming.apply import stream_apply
from tidemark.streaming.feed import stream_dedupe, stream_extract

FEED_SCHEMA = (
    "batch_seq long, row_pos long, zone string, merchant_id long, merchant_name string, email string, "
    "category_code int, seq_num long, row_marker int, arrived_at timestamp_ntz"
)
T0 = dt.datetime(2026, 7, 1)


def feed_rows():
    rows = []
    for b in range(1, 7):
        for p in range(4):
            k = (b * 7 + p * 3) % 5
            m = None if b == 1 else [0, 1, 2, 4][(b + p) % 4]
            name = None if m == 2 else f"m{b}-{p}"
            rows.append((b, b * 10 + p, "Z" if p % 2 else None, k, name, None, 5411, None, m, T0))
    rows.append((3, 39, "Z", 1, "bad", None, None, None, 3, T0))  # undefined marker
    return rows


def land(spark, folder, parts, schema=FEED_SCHEMA):
    """Each part lands as new files in the same folder, the way batches arrive."""
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def as_set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def expected_replica(spark, rows):
    df = spark.createDataFrame(rows, FEED_SCHEMA).dropDuplicates(["batch_seq", "row_pos"])
    ch = df.withColumnRenamed("batch_seq", "_batch_seq").withColumnRenamed("row_pos", "_row_pos").withColumnRenamed(
        "row_marker", "__rowMarker__"
    )
    return replay(ch, ["zone", "merchant_id"], ["merchant_name", "email", "category_code", "seq_num"])


COLS = ["zone", "merchant_id", "merchant_name", "email", "category_code", "seq_num", "last_batch_seq"]


def test_ordered_apply_out_of_order_repeats_and_restart(spark, scratch):
    rows = feed_rows()
    by_batch = {b: [r for r in rows if r[0] == b] for b in range(1, 7)}
    src, state = f"{scratch}/src", f"{scratch}/state"
    # Batches land as 2, 1 (split in two), 5, then a restart, then 3, 4 again, 6 and 4 redelivered.
    land(spark, src, [by_batch[2], by_batch[1][:2], by_batch[1][2:], by_batch[5]])
    keys, payload = ["zone", "merchant_id"], ["merchant_name", "email", "category_code", "seq_num"]
    mid = stream_apply(spark, f"{src}", state, keys, payload, max_files_per_trigger=1)
    assert as_set(mid, COLS) == as_set(expected_replica(spark, by_batch[1] + by_batch[2]), COLS)
    land(spark, src, [by_batch[3] + by_batch[4], by_batch[6] + by_batch[4]])
    final = stream_apply(spark, f"{src}", state, keys, payload, max_files_per_trigger=1)
    assert as_set(final, COLS) == as_set(expected_replica(spark, rows), COLS)


def test_dedupe_across_restarts(spark, scratch):
    rows = feed_rows()
    src, out = f"{scratch}/src", f"{scratch}/out"
    land(spark, src, [rows[:10], rows[5:15]])
    stream_dedupe(spark, src, out, ["batch_seq", "row_pos"], max_files_per_trigger=1)
    land(spark, src, [rows[10:], rows[:3]])
    result = stream_dedupe(spark, src, out, ["batch_seq", "row_pos"], max_files_per_trigger=1)
    assert result.count() == len({(r[0], r[1]) for r in rows})


LOG_SCHEMA = (
    "start_lsn binary, seqval binary, operation int, account_id long, cardholder_id long, status string, "
    "commit_time timestamp_ntz"
)


def lsn(n):
    return bytearray(n.to_bytes(10, "big"))


def test_continuous_extract_numbers_batches_without_gaps(spark, scratch):
    schema = "txn_id long, amount int, created_on timestamp_ntz, modified_on timestamp_ntz"
    t = dt.datetime(2026, 1, 1)
    src = f"{scratch}/txn"
    rows = [(i, i, t + dt.timedelta(minutes=i), t if i % 3 == 0 else None) for i in range(12)]
    land(spark, src, [rows[i * 4 : (i + 1) * 4] for i in range(3)], schema)
    stream_extract(spark, src, f"{scratch}/land/txn", ["txn_id"], max_files_per_trigger=2)
    land(spark, src, [[(100, 1, t, None)]], schema)
    out = stream_extract(spark, src, f"{scratch}/land/txn", ["txn_id"], max_files_per_trigger=2)
    got = out.collect()
    assert sorted(r["txn_id"] for r in got) == [*range(12), 100]
    assert sorted({r["_batch_seq"] for r in got}) == [1, 2, 3]
    assert all(r["__rowMarker__"] == (0 if r["modified_on"] is None else 1) for r in got)
    assert out.where(F.col("_batch_seq").isNull()).count() == 0


def test_landing_consumer_applies_in_order_and_rebuilds_on_reload(spark, scratch):
    from tidemark.pipeline.cycles import full_load
    from tidemark.sources.landing import LandingTable
    from tidemark.streaming.landing import stream_landing_replica

    schema = "k long, v string, __rowMarker__ int"
    table_dir, replica_dir, ckpt = f"{scratch}/t", f"{scratch}/r", f"{scratch}/ckpt"
    lt = LandingTable(spark, table_dir)
    lt.ensure_descriptor(["k"])
    lt.publish(spark.createDataFrame([(1, "a", 0), (2, "b", 0)], schema), number=1)
    # Batch 3 is published before batch 2: it waits until the gap is filled.
    lt.publish(spark.createDataFrame([(1, None, 2)], schema), number=3)
    rep = stream_landing_replica(spark, table_dir, replica_dir, ["k"], ["v"], ckpt, buckets=4)
    assert {(r["k"], r["v"]) for r in rep.collect()} == {(1, "a"), (2, "b")}
    lt.publish(spark.createDataFrame([(2, "b2", 1)], schema), number=2)
    rep = stream_landing_replica(spark, table_dir, replica_dir, ["k"], ["v"], ckpt, buckets=4)
    assert {(r["k"], r["v"], r["last_batch_seq"]) for r in rep.collect()} == {(2, "b2", 2)}
    source = spark.createDataFrame([(7, "z", dt.datetime(2026, 1, 1))], "k long, v string, created_on timestamp_ntz")
    full_load(spark, source, table_dir, ["k"], ["created_on"])
    rep = stream_landing_replica(spark, table_dir, replica_dir, ["k"], ["v"], ckpt, buckets=4)
    assert {(r["k"], r["v"]) for r in rep.collect()} == {(7, "z")}
