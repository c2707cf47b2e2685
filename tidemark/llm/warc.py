"""WARC archives: writing, repair of whole-file compression, and reading by offset.

Readers of WARC archives seek to a record, so every record must be a gzip
member of its own. Some tools compress a whole archive as one stream instead.
``normalise_archives`` inflates such a stream once, compresses every record by
itself and writes the offsets beside the new archive.

Files are opened through ``pyarrow.fs``, so archives may lie in any store that
it reaches from the executors.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.context import new_run_dir
from tidemark.llm.staging import staged

READ_BYTES = 1 << 20
_INDEX = "archive string, record_id string, offset long, length long"
_RECORD = "record_id string, target_uri string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else path.replace("file:/", "file:///", 1))


def _publish(store: fs.FileSystem, path: str, attempt: str) -> None:
    """Put a finished file in its place; a repeated task writes the same bytes again."""
    store.move(attempt, path)


def record(record_id: str, uri: str | None, html: bytes | None, digest: str, length: int, refers_to: str | None) -> bytes:
    """A response record, or, where ``refers_to`` names another record, a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http + (b"" if refers_to else html or b"")
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((uri or "").split()),
        "WARC-Payload-Digest": f"sha1:{sha1}",
    }
    if refers_to:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{refers_to}>"
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def inflated(source: pa.NativeFile) -> Iterator[bytes]:
    """The plain bytes of a gzip file of one or many members, a block at a time."""
    stream = zlib.decompressobj(31)
    while data := source.read(READ_BYTES):
        while data:
            yield stream.decompress(data, READ_BYTES * 4)
            data = stream.unconsumed_tail or stream.unused_data
            if stream.eof:
                stream = zlib.decompressobj(31)
    yield stream.flush()


def split_records(blocks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's header fields and all its bytes, from an archive's plain bytes."""
    held, blocks = bytearray(), iter(blocks)

    def more(size: int) -> bool:
        while len(held) < size:
            data = next(blocks, None)
            if data is None:
                return False
            held.extend(data)
        return True

    while more(1):
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not more(len(held) + 1):
                raise ValueError("archive ends inside a record's header")
        fields = _fields(bytes(held[:end]))
        size = end + 4 + int(fields["content-length"]) + 4
        if not more(size):
            raise ValueError("archive ends inside a record")
        yield fields, bytes(held[:size])
        del held[:size]


def write_archives(df: DataFrame, folder: str, most_bytes: int = 64 << 20) -> DataFrame:
    """Write one record per row and return the archives' paths.

    ``df`` has ``record_id``, ``uri``, ``html`` (binary), ``digest`` (SHA-1 in
    hex), ``length`` and ``refers_to`` (null but for revisits). Each task writes
    archives of about ``most_bytes`` of records, each compressed as one stream.
    Null uris and payloads count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root)
        context, paths, out, held = TaskContext.get(), [], None, 0
        for batch in batches:
            for at in range(batch.num_rows):
                if out is None:
                    path = f"{root}/{context.partitionId():06d}-{len(paths):06d}.warc.gz"
                    attempt, held = f"{path}.{context.taskAttemptId()}", 0
                    out, stream = store.open_output_stream(attempt, compression=None), zlib.compressobj(3, wbits=31)
                data = record(*(batch.column(c)[at].as_py() for c in ("record_id", "uri", "html", "digest", "length", "refers_to")))
                out.write(stream.compress(data))
                held += len(data)
                if held >= most_bytes:
                    out.write(stream.flush())
                    out.close()
                    _publish(store, path, attempt)
                    paths.append(path)
                    out = None
        if out is not None:
            out.write(stream.flush())
            out.close()
            _publish(store, path, attempt)
            paths.append(path)
        yield pa.RecordBatch.from_pydict({"archive": pa.array([f"{folder}/{p.rpartition('/')[2]}" for p in paths], pa.string())})

    return staged(df.mapInArrow(run, "archive string"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with one gzip member per record and return the index of offsets.

    The index (``archive``, ``record_id``, ``offset``, ``length`` of the member)
    is also written beside each archive as ``<name>.idx``, a line per record.
    An archive is read once and one record is held at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root)
        task = TaskContext.get().taskAttemptId()
        for batch in batches:
            for source in batch.column(0).to_pylist():
                name, rows, offset = source.rpartition("/")[2], [], 0
                old, old_path = _open(source)
                path = f"{root}/{name}"
                with old.open_input_stream(old_path, compression=None) as data, store.open_output_stream(f"{path}.{task}", compression=None) as out:
                    for fields, whole in split_records(inflated(data)):
                        member = zlib.compressobj(3, wbits=31)
                        packed = member.compress(whole) + member.flush()
                        out.write(packed)
                        rows.append((f"{folder}/{name}", fields["warc-record-id"].strip("<>"), offset, len(packed)))
                        offset += len(packed)
                with store.open_output_stream(f"{path}.idx.{task}", compression=None) as out:
                    out.write("".join(f"{r[1]} {r[2]} {r[3]}\n" for r in rows).encode())
                _publish(store, path, f"{path}.{task}")
                _publish(store, f"{path}.idx", f"{path}.idx.{task}")
                names = ("archive", "record_id", "offset", "length")
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)) if rows else [[]] * 4, strict=True)))

    spread = archives.repartition(max(1, archives.count()), "archive")
    return staged(spread.mapInArrow(run, _INDEX), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists by seeking to each.

    ``payload`` is null for revisits; their length is that of the original
    response's header. A response's length and digest are taken from the
    payload that was read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, opened = None, None
        for batch in batches:
            rows, held = [], 0
            for row in batch.to_pylist():
                if row["archive"] != opened:
                    store, path = _open(row["archive"])
                    source, opened = store.open_input_file(path), row["archive"]
                source.seek(row["offset"])
                fields, whole = next(split_records([zlib.decompress(source.read(row["length"]), 31)]))
                block = whole[-int(fields["content-length"]) - 4 : -4]
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit = fields["warc-type"] == "revisit"
                digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                rows.append({
                    "record_id": fields["warc-record-id"].strip("<>"),
                    "target_uri": fields.get("warc-target-uri", ""),
                    "record_type": fields["warc-type"],
                    "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
                    "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
                    "payload_digest": digest if revisit else hashlib.sha1(payload).hexdigest(),
                    "payload": None if revisit else payload,
                })
                held += len(block)
                if held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    text, number = pa.string(), pa.int64()
    kinds = [text, text, text, text, number, text, pa.binary()]
    schema = pa.schema(list(zip([c.split()[0] for c in _RECORD.split(", ")], kinds, strict=True)))
    return index.mapInArrow(run, _RECORD)


def with_revisits(pages: DataFrame, id_col: str, digest: str, length: str, least_bytes: int = 1000) -> DataFrame:
    """Add ``original``: the greatest id with the same payload, null for that row itself and for short payloads.

    Only ids, digests and lengths are compared; null ids take no part.
    """
    keys = pages.where(F.col(length) >= least_bytes).select(id_col, digest)
    latest = keys.groupBy(digest).agg(F.max(id_col).alias("original"), F.count(id_col).alias("_n"))
    repeated = keys.join(latest.where("_n > 1").drop("_n"), digest).where(F.col(id_col) != F.col("original"))
    return pages.join(repeated.select(id_col, "original"), id_col, "left")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, repair the archives' compression and read every record back."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select(
        "page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("length"), F.sha1(html).alias("digest")
    )

    def name(column: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.col(column).cast("string"))

    def number(column: str) -> Column:
        return F.substring_index(column, ":", -1).cast("long").alias(column)

    records = with_revisits(pages, "page_id", "digest", "length").select(
        name("page_id").alias("record_id"), F.col("url").alias("uri"), "html", "digest", "length",
        name("original").alias("refers_to"),
    )
    folder = new_run_dir(spark, "warc")
    index = normalise_archives(write_archives(records, f"{folder}/whole"), f"{folder}/members")
    return read_records(index).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to")
    )
