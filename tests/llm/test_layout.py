"""Shards, fingerprints and archives."""

import gzip
import hashlib
import zlib

from pyarrow import fs
from pyspark.sql import functions as F

from tidemark.context import new_run_dir
from tidemark.llm.fingerprints import anchor_hashes, fingerprinted_documents, likeness, with_anchors, with_next_row
from tidemark.llm.sharding import shard_by_size
from tidemark.llm.warc import archived_pages, normalise_archives, read_records, split_records, write_archives


def test_shards_are_near_equal_with_a_hot_text(spark):
    rows = [(i, "hot text" if i % 3 == 0 else f"text {i} " * (i % 40), 0) for i in range(3000)] + [(9000, None, 0), (9001, "", 0)]
    dealt = shard_by_size(spark.createDataFrame(rows, "key long, body string, size int"), "key", "body", 8).collect()
    assert {r.key: r.size for r in dealt} == {i: len((t or "").encode()) + 1 for i, t, _ in rows}
    bytes_of = [sum(r.size for r in dealt if r.shard == s) for s in range(8)]
    assert max(bytes_of) - min(bytes_of) < 1000
    for s in range(8):
        slots = sorted(r.slot for r in dealt if r.shard == s)
        assert slots == list(range(len(slots)))
    assert shard_by_size(spark.createDataFrame([], "key long, body string"), "key", "body", 8).count() == 0


def test_equal_texts_stay_together_beside_a_hot_text(spark):
    rows = [(i, "hot text" if i % 3 == 0 else f"text {i // 3}") for i in range(9000)]
    dealt = shard_by_size(spark.createDataFrame(rows, "key long, body string"), "key", "body", 8, whole_group=0.01).collect()
    shards = {}
    for r in dealt:
        shards.setdefault(rows[r.key][1], set()).add(r.shard)
    assert len(shards.pop("hot text")) > 1 and all(len(s) == 1 for s in shards.values())


def test_anchors_are_runs_with_the_smallest_word_at_an_edge(spark):
    words = [f"w{i * 37 % 101}" for i in range(60)]
    row = with_anchors(spark.createDataFrame([(" ".join(words),)], "t string"), "t").first()
    hashes = [r[0] for r in spark.createDataFrame([(w,) for w in words], "w string").select(F.xxhash64("w")).collect()]
    want = [i for i in range(56) if min(hashes[i], hashes[i + 4]) <= min(hashes[i + 1 : i + 4])]
    assert [a.position for a in row.anchors] == want


def test_fingerprints_of_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, "one"), (4, "one"), (5, "x" * 3000), (6, "a b c d e f g h")]
    df = with_anchors(spark.createDataFrame(texts, "key long, t string"), "t").withColumn("s", anchor_hashes(F.col("anchors")))
    near = {r.key: r.n for r in with_next_row(df, "key", ["s"]).select("key", likeness(F.col("s"), F.col("next_s")).alias("n")).collect()}
    assert near[1] == 1.0 and near[2] == 0.0 and near[3] == 1.0 and near[4] == 0.0 and len(near) == 6


def test_edited_documents(spark, data_root):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    ids = sorted(texts)
    for r in fingerprinted_documents(spark, f"{data_root}/sf0.001").collect():
        text, after = texts[r.doc_id], texts[ids[(ids.index(r.doc_id) + 1) % len(ids)]]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_a_short_passage_in_long_documents_is_found(spark):
    passage = [f"shared{i}" for i in range(500)]
    texts = [[f"{d}w{i}" for i in range(50_000)] for d in "abc"]
    texts[0][1000:1000], texts[1][40_000:40_000] = passage, passage
    folder = new_run_dir(spark, "passage-test")
    spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in fingerprinted_documents(spark, folder).collect()}
    assert 485 <= found[0].shared_words_next <= 500 and 0.003 < found[0].near_next < 0.007
    assert found[1].shared_words_next == found[2].shared_words_next == 0 and found[1].near_next == 0
    assert 24_000 < found[2].shared_words_edited < 26_000


def test_archives_round_trip_by_offset(spark):
    # Made-up pages: null, blank lines inside, a record separator as text, and one that spans many blocks.
    pages = [None, b"", b"\r\n\r\nWARC/1.1\r\n\r\n", "é".encode() * 900_000, b"plain"]
    rows = [(f"urn:x:{i}", None if i == 4 else f"http://a/{i} b", p, hashlib.sha1(p or b"").hexdigest(), len(p or b""), None) for i, p in enumerate(pages)]
    df = spark.createDataFrame(rows, "record_id string, uri string, html binary, digest string, length long, refers_to string").coalesce(1)
    folder = new_run_dir(spark, "warc-test")
    index = normalise_archives(write_archives(df, f"{folder}/whole", most_bytes=1000), f"{folder}/members")
    got = {r.record_id: r for r in read_records(index).collect()}
    assert [bytes(got[f"urn:x:{i}"].payload) for i in range(5)] == [p or b"" for p in pages]
    for entry in index.collect():  # every record is a gzip member of its own
        store, path = fs.FileSystem.from_uri(entry.archive if "://" in entry.archive else entry.archive.replace("file:/", "file:///", 1))
        with store.open_input_file(path) as f:
            f.seek(entry.offset)
            member = f.read(entry.length)
        whole = zlib.decompressobj(31)
        assert len(list(split_records([whole.decompress(member)]))) == 1 and whole.eof and not whole.unused_data
        assert gzip.decompress(member).startswith(b"WARC/1.1")


def test_pages_with_equal_payloads_are_revisits(spark, data_root):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{data_root}/odd/pages.parquet").collect()}
    latest = {}
    for i, html in sorted(pages.items()):
        latest[html] = i
    got = archived_pages(spark, f"{data_root}/odd").collect()
    assert len(got) == len(pages)
    for r in got:
        html = pages[r.page_id]
        original = latest[html] if len(html) >= 1000 and latest[html] != r.page_id else None
        assert (r.refers_to, r.record_type) == (original, "revisit" if original is not None else "response")
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
