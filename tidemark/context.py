"""Shared-storage locations and small filesystem helpers.

Every file the library writes (landing zones, replica versions, streaming
state) lives on the shared filesystem the cluster names in
``spark.checkpoint.dir``, never on a machine-local folder. File access goes
through the Hadoop FileSystem API so the same code runs on HDFS, object
stores and local disks.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session. Only a local-mode session without the setting gets
    a folder of its own (as tests do); a cluster session without it is an
    error, since a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove a query's shuffle files when the query ends, not at some later garbage collection.

    For jobs that shuffle a large table again and again. Spark 4.1 and later do so; earlier ones ignore it.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


class Files:
    """Thin access to the Hadoop FileSystem of the session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def is_dir(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    def mkdirs(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.mkdirs(p)

    def glob(self, pattern: str) -> list[str]:
        """Paths matching a glob pattern, from one listing call."""
        fs, p = self._fs(pattern)
        found = fs.globStatus(p)
        return [] if found is None else sorted(str(st.getPath()) for st in found)

    def glob_status(self, pattern: str) -> list[tuple[str, bool]]:
        """Paths matching a glob pattern with whether each is a folder, from one listing call."""
        fs, p = self._fs(pattern)
        found = fs.globStatus(p)
        return [] if found is None else sorted((str(st.getPath()), bool(st.isDirectory())) for st in found)

    def list_names(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))

    def write_text(self, path: str, text: str) -> None:
        """Write a small file so that readers see all of it or none of it."""
        fs, p = self._fs(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        self.move(str(tmp), path)

    def create_new(self, path: str, text: str) -> bool:
        """Write a small file unless there is one already; tells whether it was written.

        Nothing is renamed, so of several writers one gets the name wherever the
        store decides on new files one by one.
        """
        fs, p = self._fs(path)
        if fs.exists(p):
            return False
        try:
            out = fs.create(p, False)
        except Py4JJavaError as err:
            if "AlreadyExists" in err.java_exception.getClass().getName() or fs.exists(p):
                return False
            raise
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return True

    def move(self, src: str, dst: str) -> None:
        """Rename in one call, so readers never find the path empty on stores that rename atomically.

        An older file or an empty folder is replaced; a folder that holds anything is refused.
        """
        fs, p = self._fs(dst)
        hadoop, gateway = self._jvm.org.apache.hadoop.fs, SparkContext._gateway
        rename = getattr(hadoop, "Options$Rename")
        overwrite = gateway.new_array(rename, 1)
        overwrite[0] = rename.OVERWRITE
        where = fs.makeQualified(p)
        context = hadoop.FileContext.getFileContext(where.toUri(), self._conf)
        context.rename(fs.makeQualified(hadoop.Path(src)), where, overwrite)

    def size(self, path: str) -> int:
        """Bytes stored under a path (a file or a whole folder), from one summary call."""
        fs, p = self._fs(path)
        return int(fs.getContentSummary(p).getLength())

    def first_line(self, path: str, encoding: str = "UTF-8") -> str:
        """The first line of a text file, without its line break."""
        fs, p = self._fs(path)
        io = self._jvm.java.io
        reader = io.BufferedReader(io.InputStreamReader(fs.open(p), encoding))
        try:
            line = reader.readLine()
        finally:
            reader.close()
        return "" if line is None else str(line)

    def read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write_json(self, path: str, value) -> None:
        self.write_text(path, json.dumps(value, indent=1, sort_keys=True))

    def read_json(self, path: str, default=None):
        if not self.exists(path):
            return default
        return json.loads(self.read_text(path))

    def rename(self, src: str, dst: str) -> None:
        fs, p = self._fs(src)
        _, q = self._fs(dst)
        fs.mkdirs(q.getParent())
        if not fs.rename(p, q):
            raise OSError(f"could not rename {src} to {dst}")

    def delete_own(self, path: str) -> None:
        """Remove a folder this process created in the same run."""
        fs, p = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)
