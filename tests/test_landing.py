"""Landing zone: numbering, atomic publish, gaps, reloads and text batches."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tidemark.pipeline.cycles import full_load, sync_timestamp, take_over
from tidemark.context import Files
from tidemark.sources.landing import BatchExistsError, BatchGapError, LandingTable, batch_name

SCHEMA = "k long, v string, created_on timestamp_ntz, modified_on timestamp_ntz"
T0 = dt.datetime(2026, 1, 1)


def source(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_full_load_then_cycles(spark, scratch):
    table_dir = f"{scratch}/t"
    rows = [(1, "a", T0, None), (2, "b", T0 + dt.timedelta(days=1), None)]
    res = full_load(spark, source(spark, rows), table_dir, ["k"], ["created_on", "modified_on"])
    lt = LandingTable(spark, table_dir)
    assert res.batch == 1 and res.cursor == "2026-01-02T00:00:00.0000000"
    assert lt.key_columns() == ["k"] and list(lt.published()) == [1]
    same = sync_timestamp(spark, source(spark, rows), table_dir, ["k"], ["created_on", "modified_on"])
    assert same.batch is None and same.cursor == res.cursor
    later = rows + [(3, "c", T0 + dt.timedelta(days=2), None)]
    later[0] = (1, "a2", T0, T0 + dt.timedelta(days=3))
    nxt = sync_timestamp(spark, source(spark, later), table_dir, ["k"], ["created_on", "modified_on"])
    assert nxt.batch == 2 and nxt.rows == 2
    got = {r["k"]: r["__rowMarker__"] for r in lt.read_batch(2).collect()}
    assert got == {1: 1, 3: 0}
    feed = lt.read_batches(0)
    assert {r["_batch_seq"] for r in feed.collect()} == {1, 2}


def test_unfinished_batch_is_invisible_and_overwritten(spark, scratch):
    lt = LandingTable(spark, f"{scratch}/t")
    lt.ensure_descriptor(["k"])
    lt.publish(source(spark, [(1, "a", T0, None)]), cursor="c1")
    gen_dir = f"{scratch}/t/{lt.generation()}"
    os.makedirs(f"{gen_dir}/{batch_name(2)}")  # a crashed attempt: data folder without its cursor
    assert list(lt.published()) == [1] and lt.next_number() == 2
    pub = lt.publish(source(spark, [(2, "b", T0, None)]), cursor="c2")
    assert pub.number == 2 and list(lt.published()) == [1, 2]


def test_a_published_number_is_refused(spark, scratch):
    lt = LandingTable(spark, f"{scratch}/t")
    lt.publish(source(spark, [(1, "a", T0, None)]), cursor="c1")
    with pytest.raises(BatchExistsError):
        lt.publish(source(spark, [(2, "b", T0, None)]), cursor="c2", number=1)
    assert [r["k"] for r in lt.read_batch(1).collect()] == [1] and lt.last_cursor()["cursor"] == "c1"


def test_plain_numbered_files_are_read_and_continued(spark, scratch):
    for n in (1, 2):
        table = pa.table({"k": [n, 9], "v": [f"v{n}", f"w{n}"]})
        os.makedirs(f"{scratch}/t", exist_ok=True)
        pq.write_table(table, f"{scratch}/t/{batch_name(n)}")
    lt = LandingTable(spark, f"{scratch}/t")
    assert list(lt.published()) == [1, 2]
    pub = lt.publish(spark.createDataFrame([(3, "v3")], "k long, v string"), cursor="c3")
    assert pub.number == 3 and lt.last_cursor()["cursor"] == "c3"
    rows = {(r["_batch_seq"], r["k"]) for r in lt.read_batches().collect()}
    assert rows == {(1, 1), (1, 9), (2, 2), (2, 9), (3, 3)}
    os.rename(f"{scratch}/t/{batch_name(2)}", f"{scratch}/t/elsewhere")
    with pytest.raises(BatchGapError):
        lt.read_batches()


def test_publishing_renames_no_folder_and_one_of_two_writers_gets_a_number(spark, scratch, monkeypatch):
    rename = Files.move

    def copying(self, src, dst):
        assert not self.is_dir(src), "a store that copies file by file would show part of this folder"
        rename(self, src, dst)

    monkeypatch.setattr(Files, "move", copying)
    monkeypatch.setattr(Files, "rename", copying)
    full_load(spark, source(spark, [(1, "a", T0, None)]), f"{scratch}/t", ["k"], ["created_on"])
    lt, create = LandingTable(spark, f"{scratch}/t"), Files.create_new
    # Another writer publishes batch 2 after this one has looked for the next number and written its rows.
    with monkeypatch.context() as racing:
        racing.setattr(Files, "create_new", lambda self, path, text: create(self, path, '{"folder": "other"}') and create(self, path, text))
        with pytest.raises(BatchExistsError):
            lt.publish(source(spark, [(2, "b", T0, None)]), cursor="mine")
    assert [n for n in os.listdir(f"{lt.path}/{lt.generation()}") if n.startswith(f"{2:020d}-")] == []


def test_taking_over_files_without_a_cursor(spark, scratch):
    table_dir, days = f"{scratch}/t", [T0 + dt.timedelta(days=k) for k in range(5)]
    os.makedirs(table_dir)
    for n in (1, 2):
        rows = {"k": [n, 10 + n], "v": ["x", "y"], "created_on": [days[0], days[n]], "modified_on": [None, None]}
        pq.write_table(pa.table(rows).cast(pa.schema({"k": "int64", "v": "string", "created_on": pa.timestamp("us"), "modified_on": pa.timestamp("us")})), f"{table_dir}/{batch_name(n)}")
    before = {n: os.stat(f"{table_dir}/{batch_name(n)}").st_mtime_ns for n in (1, 2)}
    now = source(spark, [(1, "x", days[0], None), (12, "y", days[2], None), (13, "z", days[2], None), (14, "z", days[3], days[4])])
    found = {r.k: r.last_batch_seq for r in take_over(spark, now, table_dir, ["k"], ["created_on", "modified_on"]).collect()}
    assert found == {1: 1, 2: 2, 11: 1, 12: 3, 13: 3, 14: 3}
    lt = LandingTable(spark, table_dir)
    assert lt.last_cursor()["cursor"] == "2026-01-05T00:00:00.0000000" and lt.read_batch(3).count() == 3
    assert {n: os.stat(f"{table_dir}/{batch_name(n)}").st_mtime_ns for n in (1, 2)} == before
    # The next cycle starts from the stored cursor again.
    assert sync_timestamp(spark, now, table_dir, ["k"], ["created_on", "modified_on"]).batch is None


def test_taking_over_stops_at_a_missing_file(spark, scratch):
    os.makedirs(f"{scratch}/t")
    for n in (1, 3):
        pq.write_table(pa.table({"k": [n], "created_on": [T0]}), f"{scratch}/t/{batch_name(n)}")
    with pytest.raises(BatchGapError):
        take_over(spark, source(spark, [(1, "a", T0, None)]), f"{scratch}/t", ["k"], ["created_on"])
    assert sorted(n for n in os.listdir(f"{scratch}/t") if n.endswith(".parquet")) == [batch_name(1), batch_name(3)]


def test_empty_batch_skipped(spark, scratch):
    lt = LandingTable(spark, f"{scratch}/t")
    pub = lt.publish(source(spark, []), cursor="c")
    assert pub.number is None and lt.published() == {} and lt.next_number() == 1


def test_gap_fails(spark, scratch):
    lt = LandingTable(spark, f"{scratch}/t")
    lt.publish(source(spark, [(1, "a", T0, None)]), number=1)
    lt.publish(source(spark, [(3, "c", T0, None)]), number=3)
    with pytest.raises(BatchGapError):
        lt.read_batches(0)
    assert lt.read_batches(0, 1).count() == 1


INFERRED = [
    ([(1, 5, "a", None)], "k long, n long, v string, at int"),
    ([(2, None, "b", None), (3, 7.0, "c", None)], "k long, n double, v string, at int"),
    ([(4, 1, None, T0)], "k int, n int, v int, at timestamp_ntz"),
]


def test_types_inferred_per_batch_come_back_as_declared(spark, scratch):
    lt = LandingTable(spark, f"{scratch}/t")
    for rows, schema in INFERRED * 4:
        lt.publish(spark.createDataFrame(rows, schema))
    declared = spark.createDataFrame([], "k long, n int, v string, at timestamp_ntz").schema
    feed = lt.read_batches(schema=declared)
    assert feed.schema.fields[:4] == declared.fields and len(feed.inputFiles()) >= 12
    assert feed._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 3  # one scan per schema
    got = sorted((r["_batch_seq"], r.k, r.n, r.v, r["at"]) for r in feed.where("_batch_seq <= 3").collect())
    assert got == [(1, 1, 5, "a", None), (2, 2, None, "b", None), (2, 3, 7, "c", None), (3, 4, 1, None, T0)]
    for k, (value, kind) in enumerate([(2.5, "double"), (1 << 40, "long"), ("6", "string")]):
        other = LandingTable(spark, f"{scratch}/bad{k}")
        other.publish(spark.createDataFrame([(1, value)], f"k long, n {kind}"))
        with pytest.raises(Exception, match="cannot hold"):
            other.read_batches(schema=declared).collect()


# The columns of the merchant feed, in the standard descriptor layout; it declares CRLF rows while the files use LF.
MERCHANT_DESCRIPTOR = {
    "keyColumns": ["zone", "merchant_id"],
    "SchemaDefinition": {
        "Columns": [
            {"Name": "zone", "DataType": "String"},
            {"Name": "merchant_id", "DataType": "Int64"},
            {"Name": "merchant_name", "DataType": "String", "IsNullable": True},
            {"Name": "category_code", "DataType": "Int32", "IsNullable": True},
        ]
    },
    "FileFormat": "DelimitedText",
    "FileExtension": "csv",
    "FileFormatTypeProperties": {
        "FirstRowAsHeader": True,
        "RowSeparator": "\r\n",
        "ColumnSeparator": ",",
        "QuoteCharacter": '"',
        "EscapeCharacter": "\\",
        "NullValue": "N/A",
        "Encoding": "UTF-8",
    },
}

# Made-up merchants. The marker column comes, moves to the front, and gives way to another column.
MERCHANT_BATCHES = [
    "zone,merchant_id,merchant_name,category_code\nnorth,8000000001,Bakery,5462\nsouth,7,Garage,7538\n",
    "__rowMarker__,zone,merchant_id,merchant_name,category_code\n2,south,7,,\n4,north,12,\"Inn, old\",N/A\n0,south,7,Garage II,7538\n",
    "zone,merchant_id,merchant_name,category_code,seq_num\nnorth,12,Inn,7011,88\n",
]


def test_cursor_taken_from_rows(spark, scratch):
    lt = LandingTable(spark, f"{scratch}/t")
    df = source(spark, [(1, "a", T0, None), (2, "b", T0 + dt.timedelta(seconds=1, microseconds=5), None)])
    pub = lt.publish(df.withColumn("__rowMarker__", F.lit(0)), cursor_max_of="created_on")
    assert pub.cursor == "2026-01-01T00:00:01.0000050"


def test_batch_set_and_single_files_are_readable_in_order(spark, scratch):
    lt = LandingTable(spark, f"{scratch}/t")
    lt.ensure_descriptor(["k"])
    rows = [(b, i, f"v{b}-{i}") for b in (1, 2, 3) for i in range(3)]
    df = spark.createDataFrame(rows, "n long, k long, v string")
    assert lt.publish_set(df, "n", cursors={1: "c1", 2: "c2", 3: "c3"}) == [1, 2, 3]
    assert lt.last_cursor()["cursor"] == "c3"
    more = spark.createDataFrame([(4, 9, "x", 0), (5, 9, "y", 1)], "f long, k long, v string, pos long")
    assert lt.publish_files(more, "f", "pos", cursor="c5") == [4, 5]
    feed = lt.read_batches(0)
    got = feed.collect()
    assert sorted({r["_batch_seq"] for r in got}) == [1, 2, 3, 4, 5]
    # Each row carries the number of the batch it was published in, taken from its file's path.
    assert all(r["v"].startswith(f"v{r['_batch_seq']}-") for r in got if r["_batch_seq"] <= 3)
    assert {(r["_batch_seq"], r["v"]) for r in got if r["k"] == 9} == {(4, "x"), (5, "y")}
    assert lt.read_batches(3).where("k = 9").count() == 2 and lt.last_cursor()["cursor"] == "c5"


def test_read_batches_merges_schemas_and_falls_back_on_type_drift(spark, scratch):
    lt = LandingTable(spark, f"{scratch}/drift")
    lt.ensure_descriptor(["k"])
    lt.publish(spark.createDataFrame([(1, 5)], "k long, v int"), number=1)
    lt.publish(spark.createDataFrame([(2, 7, 1, "x")], "k long, v int, __rowMarker__ int, extra string"), number=2)
    feed = lt.read_batches(0)
    got = {(r["k"], r["v"], r["__rowMarker__"], r["extra"], r["_batch_seq"]) for r in feed.collect()}
    assert got == {(1, 5, 0, None, 1), (2, 7, 1, "x", 2)}
    lt.publish(spark.createDataFrame([(3, 9)], "k long, v long"), number=3)
    widened = lt.read_batches(0)
    assert dict(widened.dtypes)["v"] == "bigint"
    assert sorted((r["k"], r["_batch_seq"]) for r in widened.collect()) == [(1, 1), (2, 2), (3, 3)]


def test_jdbc_source_validates_its_arguments(spark):
    from tidemark.sources.tables import read_jdbc

    # No database runs in the tests; only the argument checks before any connection are exercised.
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://host/db")
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://host/db", table="t", partition_column="id", lower_bound=1)
