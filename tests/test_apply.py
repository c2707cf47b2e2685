"""Applying change batches: the markers over several batches, the rules, and properties."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.align import SchemaDriftError, align_batches
from tidemark.operators.changes import apply_changes, compact_changes, replay

KEYS = ["depot", "id"]
PAYLOAD = ["name", "email"]
SCHEMA = "depot string, id int, name string, email string, __rowMarker__ int, _batch_seq long, _row_pos long"


def batches(spark):
    """Made-up parts: each key's name tells what its markers, one per batch, should lead to."""
    plans = {1: "04", 2: "0-2", 3: "0-24", 4: "-1", 5: "-2", 6: "0-1-"}
    rows = [
        ("hall", key, None if m == "2" else f"part {key}", None if m == "2" else f"in batch {b}", int(m), b, key)
        for key, markers in plans.items()
        for b, m in enumerate(markers, start=1)
        if m != "-"
    ]
    return spark.createDataFrame(rows, SCHEMA)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_each_marker_over_several_batches(spark):
    expected = {
        1: {1: 1, 2: 1, 3: 1, 6: 1},
        2: {1: 2, 2: 1, 3: 1, 4: 2, 6: 1},
        3: {1: 2, 4: 2, 6: 3},
        4: {1: 2, 3: 4, 4: 2, 6: 3},
    }
    for upto, written in expected.items():
        rows = replay(batches(spark), KEYS, PAYLOAD, upto=upto).collect()
        assert {r["id"]: r["last_batch_seq"] for r in rows} == written
        assert all(r["email"] == f"in batch {r['last_batch_seq']}" for r in rows)


def test_without_keys_every_insert_stays(spark):
    feed = spark.createDataFrame([("a", 1, 1), ("a", 1, 2), ("b", 2, 1)], "v string, _batch_seq long, _row_pos long")
    feed = feed.withColumn("__rowMarker__", F.lit(None).cast("int"))
    first = replay(feed, [], ["v"], upto=1)
    assert sorted(r["v"] for r in first.collect()) == ["a", "a"]
    assert apply_changes(first, feed.where("_batch_seq = 2"), [], ["v"]).count() == 3


def test_payload_of_any_type(spark):
    feed = spark.sql("select 1 k, map('size', b) m, 0 __rowMarker__, b _batch_seq, 1 _row_pos from values (1), (2) t(b)")
    assert replay(feed, ["k"], ["m"]).first()["m"] == {"size": 2}


def test_rules_update_inserts_delete_unseen_and_reinsert(spark):
    rows = [
        ("Z", 1, "u", None, 1, 1, 1),  # update of an unseen key inserts it
        ("Z", 2, None, None, 2, 1, 2),  # delete of an unseen key does nothing
        ("Z", 3, "a", "x", 0, 1, 3),
        ("Z", 3, None, None, 2, 2, 1),
        ("Z", 3, "b", None, 0, 3, 1),  # delete followed by a re-insert
        ("Z", 4, "bad", None, 3, 1, 4),  # undefined marker is never applied
        (None, 5, "nullzone", None, 4, 1, 5),  # NULL key part is a key value of its own
    ]
    out = {(r["depot"], r["id"]): r for r in replay(spark.createDataFrame(rows, SCHEMA), KEYS, PAYLOAD).collect()}
    assert set(out) == {("Z", 1), ("Z", 3), (None, 5)}
    assert out[("Z", 3)]["name"] == "b" and out[("Z", 3)]["email"] is None


def test_rank_before_dropping_deletes(spark):
    rows = [("Z", 1, "old", None, 0, 1, 1), ("Z", 1, None, None, 2, 2, 1)]
    assert replay(spark.createDataFrame(rows, SCHEMA), KEYS, PAYLOAD).count() == 0


def random_feed(seed, n_batches=6, n_keys=8):
    rnd = random.Random(seed)
    out = []
    for b in range(1, n_batches + 1):
        for p in range(rnd.randint(0, 6)):
            k = rnd.randint(1, n_keys)
            depot = rnd.choice(["A", "a", None])
            m = rnd.choice([None, 0, 1, 2, 4, 3]) if b > 1 else None
            name = None if m == 2 else rnd.choice(["x", "y", None, " x "])
            out.append((depot, k, name, None, m, b, p))
    return out


@settings(max_examples=8, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_replay_equals_batch_by_batch_apply(spark, seed):
    feed = spark.createDataFrame(random_feed(seed), SCHEMA)
    state = replay(feed.where("_batch_seq <= 1"), KEYS, PAYLOAD)
    for b in range(2, 7):
        state = apply_changes(state, feed.where(F.col("_batch_seq") == b), KEYS, PAYLOAD)
        state = spark.createDataFrame(state.collect(), state.schema)
    assert as_set(state) == as_set(replay(feed, KEYS, PAYLOAD))


@settings(max_examples=6, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_apply_twice_changes_nothing(spark, seed):
    feed = spark.createDataFrame(random_feed(seed), SCHEMA)
    base = replay(feed.where("_batch_seq <= 3"), KEYS, PAYLOAD)
    changes = feed.where("_batch_seq > 3")
    once = apply_changes(base, changes, KEYS, PAYLOAD)
    twice = apply_changes(spark.createDataFrame(once.collect(), once.schema), changes, KEYS, PAYLOAD)
    assert as_set(once) == as_set(twice)


@settings(max_examples=6, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_compacted_batches_replay_the_same(spark, seed):
    feed = spark.createDataFrame(random_feed(seed), SCHEMA)
    compacted = compact_changes(feed, KEYS, PAYLOAD)
    assert as_set(replay(compacted, KEYS, PAYLOAD)) == as_set(replay(feed, KEYS, PAYLOAD))


def test_align_fills_marker_and_new_columns(spark):
    a = spark.createDataFrame([("A", 1, "n")], "depot string, id int, name string")
    b = spark.createDataFrame([("A", 2, "m", 1)], "depot string, id long, name string, __rowMarker__ int")
    c = spark.createDataFrame([("A", 3, "o", "400")], "depot string, id int, name string, seqNum string")
    out = {r["id"]: r for r in align_batches([a, b, c]).collect()}
    assert out[1]["__rowMarker__"] == 0 and out[2]["__rowMarker__"] == 1 and out[3]["__rowMarker__"] == 0
    assert out[3]["seqNum"] == "400" and out[1]["seqNum"] is None
    assert align_batches([a, b]).schema["id"].dataType.typeName() == "long"
    with pytest.raises(SchemaDriftError):
        align_batches([a, c], on_new_column="fail")
    retyped = spark.createDataFrame([("A", "x", "n")], "depot string, id string, name string")
    with pytest.raises(SchemaDriftError):
        align_batches([a, retyped])


def test_changes_without_an_order_are_refused(spark):
    """Copies of a change are one change; two different ones in the same place fail, unless a later one decides."""
    schema = "_batch_seq long, _row_pos long, id long, v string, __rowMarker__ int"
    copies = [(1, 1, 1, "a", 0), (1, 1, 1, "a", 0)]
    clash = [*copies, (1, 1, 1, "b", 0)]
    assert replay(spark.createDataFrame(copies, schema), ["id"], ["v"]).count() == 1
    with pytest.raises(Exception, match="two different changes"):
        replay(spark.createDataFrame(clash, schema), ["id"], ["v"]).collect()
    later = replay(spark.createDataFrame([*clash, (1, 2, 1, "c", 1)], schema), ["id"], ["v"]).collect()
    assert [r["v"] for r in later] == ["c"]
