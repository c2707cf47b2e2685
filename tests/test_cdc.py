"""Change-log operators on a made-up stock log, with one item for each case of the net-change rules."""

import datetime as dt
import random

import pytest

from tidemark.operators import cdc
from tidemark.pipeline.cycles import log_cycle
from tidemark.sources.landing import LandingTable

START = dt.datetime(2026, 3, 1)
SCHEMA = "start_lsn binary, seqval binary, operation int, site string, item string, qty int, commit_time timestamp_ntz"
#: Item, its changes in order (i insert, u update, d delete), and the net change of them all.
CASES = [
    ("new", "i", "insert"),
    ("new-and-corrected", "iuu", "insert"),
    ("came-and-went", "iud", None),
    ("recounted", "uu", "update"),
    ("sold-out", "ud", "delete"),
    ("back-again", "di", "update"),
    ("back-and-gone", "did", "delete"),
]


def position(n):
    return bytearray(n.to_bytes(10, "big"))


def stock_log(spark, cases=CASES, site="north"):
    """Changes of all items by turns; quantity is the position. Updates have both halves, deletes come twice."""
    rows, at = [], 0
    for turn in range(3):
        for item, changes, _ in cases:
            if turn < len(changes):
                at += 1
                ops = {"i": [2], "u": [3, 4], "d": [1, 1]}[changes[turn]]
                rows += [(position(at), position(at), op, site, item, at, START + dt.timedelta(hours=at)) for op in ops]
    return spark.createDataFrame(rows, SCHEMA)


def test_net_change_of_each_first_and_last_pair(spark):
    net = cdc.net_changes(stock_log(spark), ["item"], ["qty"]).collect()
    assert {r["item"]: r["op"] for r in net} == {item: op for item, _, op in CASES if op}
    assert all((r["qty"] is None) == (r["op"] == "delete") for r in net)


def test_all_changes_drops_repeated_rows(spark):
    changes = cdc.all_changes(stock_log(spark)).where("op != 'update_before'")
    assert changes.count() == sum(len(c) for _, c, _ in CASES)


def test_positions_compare_as_unsigned_bytes(spark):
    high = bytearray(b"\xf0" + b"\x00" * 9)
    late = spark.createDataFrame([(high, high, 2, "north", "last", 0, START)], SCHEMA)
    assert cdc.position_bounds(stock_log(spark).unionByName(late)) == (bytes(position(1)), bytes(high))


def test_history_and_as_of_agree_at_every_hour(spark):
    log = stock_log(spark)
    versions = cdc.history(log, "item", ["qty"]).collect()
    for hour in (1, 8, 12, 40):
        at = START + dt.timedelta(hours=hour)
        known = {r["item"]: r["qty"] for r in cdc.as_of(log, ["item"], ["qty"], at).collect()}
        open_then = [r for r in versions if r["valid_from"] <= at and (r["valid_to"] is None or r["valid_to"] > at)]
        assert known == {r["item"]: r["qty"] for r in open_then}


def test_log_cycle_publishes_every_part_of_a_composite_key(spark, scratch):
    both = stock_log(spark).unionByName(stock_log(spark, site="south"))
    rows, result = log_cycle(spark, both, f"{scratch}/stock", ["site", "item"], ["qty"], None)
    assert result.rows == 2 * sum(op is not None for *_, op in CASES)
    assert rows.select("site", "item").distinct().count() == result.rows


def test_a_position_that_the_log_lost_is_an_error(spark, scratch):
    later = stock_log(spark).where("qty > 5")
    with pytest.raises(cdc.LogCoverageError):
        log_cycle(spark, later, f"{scratch}/stock", ["item"], ["qty"], bytes(position(2)))


PLACES = "start_lsn binary, seqval binary, operation int, shelf string, item int, qty int, commit_time timestamp_ntz"


def moving_items(draw, steps):
    """A made-up log of items that move between shelves, key (shelf, item), and the list after each position."""
    where, rows, lists = {}, [], [{}]
    for at in range(1, steps + 1):
        item = draw.randrange(6)
        old, new = where.get(item), (draw.choice([None, "a", "b", None, "c"]), at)
        took, left = (4, 3) if old and new[0] else (2, 1)
        if old:
            rows.append((position(at), position(at), left, old[0], item, old[1], START))
            del where[item]
        if new[0]:
            rows.append((position(at), position(at), took, new[0], item, at, START))
            where[item] = new
        lists.append({(shelf, i): qty for i, (shelf, qty) in where.items()})
    return rows, lists


@pytest.mark.parametrize("net", [True, False])
def test_changed_keys_leave_no_row_behind(spark, scratch, net):
    draw = random.Random(6)
    rows, lists = moving_items(draw, 60)
    draw.shuffle(rows)
    log = spark.createDataFrame(rows + rows[:9], PLACES)
    lt = LandingTable(spark, f"{scratch}/t")
    positions = sorted({int.from_bytes(r[0]) for r in rows})
    for stored in (positions[0], positions[15], positions[-2]):
        rows, result = log_cycle(spark, log, lt.path, ["shelf", "item"], ["qty"], bytes(position(stored)), net=net, keys_change=True)
        held = dict(lists[stored])
        for r in sorted(rows.collect(), key=lambda r: r["change_pos"] if not net else 0):
            known = (r.shelf, r.item) in held
            if net:
                assert known == (r["__rowMarker__"] != 0)
            held[r.shelf, r.item] = r.qty
            if r["__rowMarker__"] == 2:
                assert r.qty is None
                del held[r.shelf, r.item]
        assert held == lists[-1] and result.cursor == bytes(position(positions[-1])).hex().upper()
    assert lt.key_columns() == ["shelf", "item"]


def test_a_position_that_the_log_lost_is_refused_for_composite_keys(spark, scratch):
    rows, _ = moving_items(random.Random(1), 20)
    log = spark.createDataFrame([r for r in rows if r[0] > position(5)], PLACES)
    with pytest.raises(cdc.LogCoverageError):
        log_cycle(spark, log, f"{scratch}/t", ["shelf", "item"], ["qty"], bytes(position(2)), keys_change=True)
