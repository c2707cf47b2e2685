"""The landing zone: numbered change batches of one table.

Layout of a table folder::

    <table>/_metadata.json            descriptor: {"keyColumns": [...]} (+ declared columns and dialect for text)
    <table>/_generation.json          {"generation": "<id>"}: the current load generation
    <table>/<generation>/00000000000000000001-<attempt>.parquet/   part files + _cursor.json
    <table>/<generation>/00000000000000000001.json                 commit record: names the folder
    <table>/<generation>/folded-00000000000000000030.json          fold record: names the snapshot of batches 1 to 30
    <table>/notices/<generation>-<n>.json               written after a publish, for streaming consumers

A batch is written, cursor included, to a folder of its own. Creating the
commit record, which only works if there is none for the number, publishes it.
No folder is renamed, so on every store a reader sees all of a batch or
nothing, a crashed attempt leaves the number free, and of two writers one gets it.
Number and cursor of the next cycle come from the newest published batch.
A fold record puts a snapshot in the place of all batches up to its number, at once for every reader.
A reload starts a new generation once its batch 1 is complete: the earlier
batches stay on disk but are no longer readable through this class, and
consumers that see the generation change rebuild their replica. Two other
layouts are read as well: folders ``<n>.parquet`` that hold their ``_cursor.json``, and
one file per number, consecutive files ``<n>.parquet`` followed by a sidecar
``_cursor-<last>.json`` that lists them.

A folder without ``_generation.json`` that holds numbered files was written by
another tool: every ``<n>.parquet`` directly in it is a published batch, and
later batches are published beside them under such names, by one rename each, so
that the tool's own readers find them.
"""

from __future__ import annotations

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..context import Files
from ..functions.markers import MARKER
from ..functions.timefmt import format_cursor

NUMBER_WIDTH = 20
_BATCH_NAME = re.compile(r"^(\d{20})\.parquet$")
_ATTEMPT_NAME = re.compile(r"^(\d{20})-[0-9a-f]+\.parquet$")
_RECORD_NAME = re.compile(r"^(\d{20})\.json$")
_FOLD_NAME = re.compile(r"^folded-(\d{20})\.json$")
BATCH_SEQ = "_batch_seq"
ROW_POS = "_row_pos"


def batch_name(number: int) -> str:
    return f"{int(number):0{NUMBER_WIDTH}d}.parquet"


class BatchGapError(RuntimeError):
    """A batch number is missing: nothing past it may be applied."""


class BatchFoldedError(BatchGapError):
    """Batches after the given one were folded into a snapshot: start again from that."""


class BatchExistsError(RuntimeError):
    """The batch number is published, and consumers may have applied it."""


@dataclass(frozen=True)
class Published:
    number: int | None
    rows: int
    cursor: str | None
    metrics: dict | None = None


class LandingTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = Files(spark)
        self._written: set[str] = set()

    # descriptor and generation -------------------------------------------------
    def descriptor(self) -> dict | None:
        return self.files.read_json(f"{self.path}/_metadata.json")

    def key_columns(self) -> list[str]:
        d = self.descriptor() or {}
        return list(d.get("keyColumns", d.get("KeyColumns", [])))

    def ensure_descriptor(self, keys: list[str], extra: dict | None = None) -> dict:
        current = self.descriptor()
        if current is None:
            current = {"keyColumns": list(keys), **(extra or {})}
            self.files.write_json(f"{self.path}/_metadata.json", current)
        return current

    def generation(self) -> str | None:
        g = self.files.read_json(f"{self.path}/_generation.json")
        return None if g is None else g["generation"]

    def start_generation(self, gen: str | None = None) -> str:
        """Begin a new load generation; batches of earlier ones become unreadable."""
        gen = gen or uuid.uuid4().hex
        self.files.mkdirs(f"{self.path}/{gen}")
        self.files.write_json(f"{self.path}/_generation.json", {"generation": gen})
        return gen

    def _plain_batches(self) -> dict[int, str]:
        """Numbered files or folders directly in the table folder."""
        names = (path.rsplit("/", 1)[1] for path in self.files.glob(f"{self.path}/*.parquet"))
        return {int(m.group(1)): f"{self.path}/{m.group(0)}" for m in map(_BATCH_NAME.match, names) if m}

    def _gen_dir(self) -> str:
        gen = self.generation()
        if gen is None and self._plain_batches():
            return self.path
        return f"{self.path}/{gen or self.start_generation()}"

    # listing ---------------------------------------------------------------------
    def published(self) -> dict[int, str]:
        """Published batch numbers of the current generation and their paths.

        The folder of a commit record is the only one of its number, or the one
        that the record names. Records are listed first: their folders are there by then.
        """
        gen = self.generation()
        if gen is None:
            return dict(sorted(self._plain_batches().items()))
        base = f"{self.path}/{gen}"
        found: dict[int, str] = {}
        for folder in (c.rsplit("/", 2)[1] for c in self.files.glob(f"{base}/*.parquet/_cursor.json")):
            if m := _BATCH_NAME.match(folder):
                found[int(m.group(1))] = f"{base}/{folder}"
        for meta in self._sidecars(base):
            for n in meta["files"]:
                if meta.get("set"):
                    found[int(n)] = f"{base}/{meta['set']}/{meta['column']}={int(n)}"
                else:
                    found[int(n)] = f"{base}/{batch_name(int(n))}"
        names = self._names(f"{base}/*.json")
        records = [int(m.group(1)) for m in map(_RECORD_NAME.match, names) if m]
        folded = self._last_fold(names)
        attempts: dict[int, list[str]] = {}
        for m in filter(None, map(_ATTEMPT_NAME.match, self._names(f"{base}/*-*.parquet"))):
            attempts.setdefault(int(m.group(1)), []).append(m.group(0))
        for n in (n for n in records if n > folded):
            own = attempts[n] if len(attempts[n]) == 1 else [self.files.read_json(self._record(base, n))["folder"]]
            found[n] = f"{base}/{own[0]}"
        if folded:
            snapshot = self.files.read_json(self._fold_record(base, folded))["folder"]
            found = {n: path for n, path in found.items() if n > folded} | {folded: f"{base}/{snapshot}"}
        return dict(sorted(found.items()))

    def _last_fold(self, names: list[str]) -> int:
        return max((int(m.group(1)) for m in map(_FOLD_NAME.match, names) if m), default=0)

    def _fold_record(self, folder: str, number: int) -> str:
        return f"{folder}/folded-{number:0{NUMBER_WIDTH}d}.json"

    def folded(self) -> int:
        """The number up to which batches were folded into a snapshot; 0 if none were."""
        gen = self.generation()
        return 0 if gen is None else self._last_fold(self._names(f"{self.path}/{gen}/folded-*.json"))

    def _names(self, pattern: str) -> list[str]:
        return [path.rsplit("/", 1)[1] for path in self.files.glob(pattern)]

    def _record(self, folder: str, number: int) -> str:
        return f"{folder}/{number:0{NUMBER_WIDTH}d}.json"

    def _sidecars(self, base: str) -> list[dict]:
        return [self.files.read_json(path) for path in self.files.glob(f"{base}/_cursor-*.json")]

    def next_number(self) -> int:
        pub = self.published()
        return (max(pub) + 1) if pub else 1

    def stored_cursor(self, number: int) -> dict | None:
        """What was stored with a published batch; None for a batch that another tool wrote."""
        path = self.published().get(number)
        if path is None:
            return None
        if self.files.is_dir(path) and self.files.exists(f"{path}/_cursor.json"):
            return self.files.read_json(f"{path}/_cursor.json")
        for meta in self._sidecars(f"{self.path}/{self.generation()}"):
            if number in meta["files"]:
                per = (meta.get("cursors") or {}).get(str(number))
                return {**meta, "batch": number, "cursor": per if per is not None else meta.get("cursor")}
        return None

    def last_cursor(self) -> dict | None:
        """The cursor stored with the newest published batch."""
        return self.stored_cursor(max(self.published(), default=0))

    # publishing ------------------------------------------------------------------
    def publish(
        self,
        df: DataFrame,
        cursor: str | None = None,
        cursor_max_of: str | None = None,
        number: int | None = None,
        skip_empty: bool = True,
        extra: dict | None = None,
        metrics: dict | None = None,
    ) -> Published:
        """Write ``df`` and its cursor, then show both as the next batch.

        ``cursor`` is stored as given; with ``cursor_max_of`` the cursor is the
        maximum of that column over the written rows, counted in the same pass
        as the write. With ``skip_empty`` an empty batch is removed again and
        nothing is published. A ``number`` that is published already is refused.
        """
        taken = self.published()
        n = int(number) if number is not None else max(taken, default=0) + 1
        if n in taken or (number is not None and n <= self.folded()):
            raise BatchExistsError(f"batch {n} of {self.path} is already published")
        folder = self._gen_dir()
        got = self._write_batch(df, folder, n, self.generation(), cursor, cursor_max_of, skip_empty, extra, metrics)
        if got.number is not None:
            self._notify([n])
        return got

    def publish_reload(self, df: DataFrame, cursor: str | None = None, extra: dict | None = None) -> Published:
        """Write ``df`` as batch 1 of a new generation, which replaces the current one when it is complete."""
        gen = uuid.uuid4().hex
        got = self._write_batch(df, f"{self.path}/{gen}", 1, gen, cursor, extra=extra)
        self.start_generation(gen)
        self._notify([1])
        return got

    def publish_fold(self, snapshot: DataFrame, number: int, quarantine: DataFrame) -> None:
        """Put ``snapshot`` in the place of all batches up to ``number``, with the cursor of that batch.

        ``quarantine`` holds their rows that were never applied; it is kept
        beside the snapshot. Readers see the old batches until the fold record is
        there, and the snapshot from then on. The old batches stay on disk for
        readers that have begun; see ``remove_folded``.
        """
        gen = self.generation()
        if gen is None:
            raise ValueError(f"{self.path} holds another tool's files, which are left as they are")
        base, attempt = f"{self.path}/{gen}", uuid.uuid4().hex
        data, aside = f"{number:0{NUMBER_WIDTH}d}-{attempt}.parquet", f"_quarantine-{attempt}"
        cursor = self.stored_cursor(number) or {}
        quarantine.write.parquet(f"{base}/{aside}")
        snapshot.write.parquet(f"{base}/{data}")
        kept = {k: cursor[k] for k in ("cursor", "kind") if k in cursor}
        body = {"batch": number, "next_file_sequence": number + 1, "generation": gen, "folded": True, **kept}
        self.files.write_json(f"{base}/{data}/_cursor.json", body)
        record = json.dumps({"folder": data, "quarantine": aside})
        if not self.files.create_new(self._fold_record(base, number), record):
            self.files.delete_own(f"{base}/{data}")
            self.files.delete_own(f"{base}/{aside}")

    def quarantined(self) -> DataFrame | None:
        """Rows of folded batches that were never applied; None if nothing was folded."""
        base = f"{self.path}/{self.generation()}"
        records = [self.files.read_json(path) for path in self.files.glob(f"{base}/folded-*.json")]
        paths = [f"{base}/{r['quarantine']}" for r in records]
        return self.spark.read.option("mergeSchema", "true").parquet(*paths) if paths else None

    def remove_folded(self) -> list[str]:
        """Delete folded batches that this object wrote, once nobody reads them; returns the folders that others wrote."""
        base, shown = f"{self.path}/{self.generation()}", set(self.published().values())
        old = []
        for path in self.files.glob(f"{base}/*.parquet") + self.files.glob(f"{base}/_set-*/*=*"):
            number = _batch_in_path(path)
            mine = f"{base}/{path.rsplit(f'/{self.generation()}/', 1)[1]}"
            if number is None or number > self.folded() or mine in shown:
                continue
            if mine in self._written:
                self.files.delete_own(mine)
            else:
                old.append(mine)
        return old

    def _write_batch(
        self,
        df: DataFrame,
        folder: str,
        n: int,
        generation: str | None,
        cursor: str | None,
        cursor_max_of: str | None = None,
        skip_empty: bool = False,
        extra: dict | None = None,
        metrics: dict | None = None,
    ) -> Published:
        data = f"{n:0{NUMBER_WIDTH}d}-{uuid.uuid4().hex}.parquet"
        # Readers of a plain folder take every visible name in it for a batch.
        attempt = f"{folder}/{data}" if generation else f"{folder}/_{data}"
        self._written.add(attempt)
        obs = Observation(f"publish_{uuid.uuid4().hex[:8]}")
        observed = [F.count(F.lit(1)).alias("rows")]
        if cursor_max_of:
            observed.append(F.max(cursor_max_of).alias("mark"))
        for name, expr in (metrics or {}).items():
            observed.append(expr.alias(name))
        df.observe(obs, *observed).write.parquet(attempt)
        got = obs.get
        rows = int(got.get("rows", 0))
        if cursor_max_of and got.get("mark") is not None:
            cursor = format_cursor(got["mark"])
        if rows == 0 and skip_empty:
            self.files.delete_own(attempt)
            return Published(None, 0, None, got)
        body = {"batch": n, "next_file_sequence": n + 1, "generation": generation, "cursor": cursor, "rows": rows}
        body |= extra or {}
        self.files.write_json(f"{attempt}/_cursor.json", body)
        if generation is None:
            self.files.move(attempt, f"{folder}/{batch_name(n)}")
        elif not self.files.create_new(self._record(folder, n), json.dumps({"folder": data})):
            self.files.delete_own(attempt)
            raise BatchExistsError(f"batch {n} of {self.path} is already published")
        return Published(n, rows, cursor, got)

    def publish_files(
        self,
        df: DataFrame,
        file_col: str,
        order_col: str,
        cursor: str | None = None,
        cursors: dict[int, str] | None = None,
    ) -> list[int]:
        """Publish one file per value of ``file_col`` (consecutive batch numbers),
        rows in ``order_col`` order, then the sidecar that makes them visible.
        ``cursors`` optionally stores a cursor per file number."""
        base = self._gen_dir()
        staging = f"{base}/_staging-{uuid.uuid4().hex[:8]}"
        (
            df.repartition(file_col)
            .sortWithinPartitions(file_col, order_col)
            .write.partitionBy(file_col)
            .parquet(staging)
        )
        numbers = []
        for name in self.files.list_names(staging):
            if not name.startswith(f"{file_col}="):
                continue
            n = int(name.split("=", 1)[1])
            parts = [p for p in self.files.list_names(f"{staging}/{name}") if p.endswith(".parquet")]
            if len(parts) != 1:
                raise RuntimeError(f"expected one file for batch {n}, found {len(parts)}")
            self.files.rename(f"{staging}/{name}/{parts[0]}", f"{base}/{batch_name(n)}")
            numbers.append(n)
        self.files.delete_own(staging)
        numbers.sort()
        if numbers:
            self.files.write_json(
                f"{base}/_cursor-{numbers[-1]:0{NUMBER_WIDTH}d}.json",
                {
                    "files": numbers,
                    "generation": self.generation(),
                    "cursor": cursor if cursor is not None else (cursors or {}).get(numbers[-1]),
                    "cursors": {str(k): v for k, v in (cursors or {}).items()},
                },
            )
        self._notify(numbers)
        return numbers

    def publish_set(
        self, df: DataFrame, batch_col: str, cursors: dict[int, str] | None = None, order_col: str | None = None
    ) -> list[int]:
        """Publish many consecutive batches in one write, partitioned by ``batch_col``.

        No file is renamed (renames are copies on object stores): the batches
        stay in the partition folders of one set, and a sidecar written last
        lists their numbers and cursors. Range partitioning on the batch
        number keeps each batch in few files; with ``order_col`` rows are also
        in its order, and a large batch is spread over several tasks. A number
        that has a cursor but no rows becomes an empty batch.
        """
        base = self._gen_dir()
        name = f"_set-{uuid.uuid4().hex[:12]}"
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        order = [batch_col, *([order_col] if order_col else [])]
        df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.partitionBy(batch_col).parquet(f"{base}/{name}")
        prefix = f"{batch_col}="
        numbers = sorted(int(x[len(prefix):]) for x in self.files.list_names(f"{base}/{name}") if x.startswith(prefix))
        for empty in sorted(set(cursors or {}) - set(numbers)):
            df.drop(batch_col).limit(0).write.parquet(f"{base}/{name}/{prefix}{empty}")
            numbers.append(empty)
        numbers.sort()
        self._written.update(f"{base}/{name}/{prefix}{k}" for k in numbers)
        if numbers:
            self.files.write_json(
                f"{base}/_cursor-{numbers[-1]:0{NUMBER_WIDTH}d}.json",
                {
                    "files": numbers,
                    "set": name,
                    "column": batch_col,
                    "generation": self.generation(),
                    "cursors": {str(k): v for k, v in (cursors or {}).items()},
                },
            )
        self._notify(numbers)
        return numbers

    def notices_dir(self) -> str:
        return f"{self.path}/notices"

    def _notify(self, numbers: list[int]) -> None:
        """A visible file announcing published batches, written after their cursor.

        File streams skip names starting with ``_``, so a streaming consumer
        watches this folder to learn that batches were published; it then
        reads them through this class.
        """
        if numbers:
            gen = self.generation()
            self.files.write_json(
                f"{self.notices_dir()}/{gen or 'plain'}-{max(numbers):0{NUMBER_WIDTH}d}.json",
                {"generation": gen, "first": int(min(numbers)), "last": int(max(numbers))},
            )

    # reading ---------------------------------------------------------------------
    def read_batch(self, number: int) -> DataFrame:
        path = self.published().get(number)
        if path is None:
            raise FileNotFoundError(f"batch {number} is not published")
        return self.spark.read.parquet(path)

    def numbers_between(self, after: int = 0, upto: int | None = None) -> dict[int, str]:
        """Published batches after ``after`` up to ``upto``; fails on a gap.

        From the start (0) that is the snapshot of folded batches, if any, and what
        follows. Batches after a folded one are no longer there one by one.
        """
        folded, pub = self.folded(), self.published()
        if folded and (0 < after < folded or (upto is not None and upto < folded)):
            raise BatchFoldedError(f"batches up to {folded} of {self.path} are folded into a snapshot")
        after = max(after, folded - 1) if folded else after
        wanted = {n: p for n, p in pub.items() if n > after and (upto is None or n <= upto)}
        last = upto if upto is not None else (max(wanted) if wanted else after)
        missing = [n for n in range(after + 1, last + 1) if n not in wanted]
        if missing:
            raise BatchGapError(f"missing batch numbers {missing[:10]} in {self.path}")
        return wanted

    def read_batches(self, after: int = 0, upto: int | None = None, schema: StructType | None = None) -> DataFrame | None:
        """A range of batches as one change feed with ``_batch_seq`` and ``_row_pos``.

        All batches are read in one scan whose schema merges theirs by column
        name (footers are merged by a distributed job), with the batch number
        taken from each file's path; a column a batch lacks is NULL, and a
        missing marker reads as insert. If the batch schemas cannot merge (a
        type changed), batches of one schema are read in one scan each and
        aligned, which widens losslessly or raises. With ``schema``, the table's
        declared columns, types may differ in any way as long as every value
        fits its declared type exactly; one that does not fails the job.
        """
        from ..operators.align import align_batches, align_to

        paths = self.numbers_between(after, upto)
        if not paths:
            return None
        if schema is not None:
            own = [StructField(BATCH_SEQ, LongType()), StructField(ROW_POS, LongType())]
            return align_to(self._scans(list(paths.values())), StructType([*schema.fields, *own]))
        try:
            merged = self.spark.read.option("mergeSchema", "true").parquet(*paths.values())
        except Exception as err:
            if "CANNOT_MERGE_SCHEMAS" not in str(err):
                raise
            return align_batches(self._scans(list(paths.values())))
        if MARKER in merged.columns:
            merged = merged.withColumn(MARKER, F.coalesce(F.col(MARKER).cast("int"), F.lit(0)))
        else:
            merged = merged.withColumn(MARKER, F.lit(0).cast("int"))
        return with_positions(merged, batch_number_of_file())

    def _scans(self, paths: list[str], parallelism: int = 16) -> list[DataFrame]:
        """One scan for each distinct schema of the batches, in order of first appearance.

        All files of a batch come from one write, so one footer per batch is looked at.
        """
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            schemas = list(pool.map(lambda path: self.spark.read.parquet(path).schema, paths))
        groups: dict[str, tuple[StructType, list[str]]] = {}
        for path, found in zip(paths, schemas, strict=True):
            groups.setdefault(found.json(), (found, []))[1].append(path)
        scans = [self.spark.read.schema(found).parquet(*same) for found, same in groups.values()]
        return [with_positions(scan, batch_number_of_file()) for scan in scans]


def _batch_in_path(path: str) -> int | None:
    """The batch number of a batch folder."""
    found = re.search(r"/(\d{20})(-[0-9a-f]+)?\.parquet$|=(\d+)$", path)
    return int(found.group(1) or found.group(3)) if found else None


def batch_number_of_file():
    """The batch number of the file a row was read from: ``<n>[-<attempt>].parquet``
    (a batch folder or a single file) or ``<column>=<n>/`` (a published set)."""
    path = F.col("_metadata.file_path")
    own = F.regexp_extract(path, r"/(\d{20})(-[0-9a-f]+)?\.parquet(/[^/]*)?$", 1)
    in_set = F.regexp_extract(path, r"=(\d+)/[^/]*$", 1)
    return F.when(F.length(own) > 0, own).otherwise(in_set).cast("long")


def with_positions(df: DataFrame, number) -> DataFrame:
    """Add the batch number (a number or a column) and each row's position,
    taken from the file it was read from (part number, then row index within
    the file)."""
    path = F.col("_metadata.file_path")
    digits = F.regexp_extract(path, r"part-(\d+)", 1)
    part = F.when(F.length(digits) > 0, digits.cast("long")).otherwise(F.lit(0).cast("long"))
    pos = F.shiftleft(part, 40) + F.col("_metadata.row_index")
    batch = number if isinstance(number, Column) else F.lit(int(number)).cast("long")
    return df.withColumn(BATCH_SEQ, batch).withColumn(ROW_POS, pos)


def ensure_marker(df: DataFrame) -> DataFrame:
    if MARKER in df.columns:
        return df
    return df.withColumn(MARKER, F.lit(0).cast("int"))
