"""A folder of Parquet tables that are replaced by switching versions.

Plain Parquet has no transactions, so a table is a set of immutable version
folders, and one small manifest for the whole store names the current version
of every table. A write lands in new version folders and only then replaces
the manifest, in one rename. Readers see either the old tables or the new
ones, never a half-written or half-switched group, and a plan that reads the
current version can safely produce the next one. One job writes to a store at
a time.

The store lives under a shared folder (on a cluster, the one
``spark.checkpoint.dir`` names); see :func:`work_root`.
"""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: the session's checkpoint directory.

    Written tables, saved models, streaming checkpoints and ``checkpoint()``
    data all go under ``spark.checkpoint.dir``, so they survive the loss of
    any executor. On a cluster that setting must name a shared folder (an
    unset one is an error); only a local session without it gets a fresh
    local folder, registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = sc.getCheckpointDir()
        # Spark adds a per-context folder below the configured one; state must
        # outlive the context, so keep the folder above it.
        path = current.rstrip("/").rsplit("/", 1)[0] if current else None
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="ledgerflow-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s for this local session", path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # Without separate checksum files, which cannot switch in the same rename.
        fs = fs.getRawFileSystem()
    return fs, hpath, jvm


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under a temporary name, then rename it over the old one.

    A stop at any point leaves the old file or the new one.
    """
    fs, hpath, jvm = _hadoop_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.getUri().getScheme() == "file":
        if not fs.rename(tmp, hpath):
            raise OSError(f"cannot replace {path}")
        return
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(tmp, hpath, options)


def folder_fingerprint(spark: SparkSession, path: str) -> str:
    """A short hash of the files under ``path``: names, sizes and modification times.

    Only file metadata is listed (no data is read), so new or rewritten
    files change the fingerprint and anything derived from the old files
    is recognised as stale.
    """
    import hashlib

    fs, hpath, _ = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return "missing"
    digest = hashlib.sha1()
    files = fs.listFiles(hpath, True)
    entries = []
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    for e in sorted(entries):
        digest.update(e.encode())
    return digest.hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


@dataclass
class TableStore:
    """Versioned Parquet tables under one root folder."""

    spark: SparkSession
    root: str

    def manifest(self) -> dict[str, str]:
        """The current version of every table."""
        text = read_text(self.spark, f"{self.root}/_MANIFEST.json")
        return json.loads(text) if text else {}

    def current_version(self, name: str) -> str | None:
        return self.manifest().get(name)

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def path(self, name: str) -> str:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no version in {self.root}")
        return f"{self.root}/{name}/{version}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stage(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new, not yet current, version; return its id."""
        version = f"v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/{version}")
        return version

    def switch(self, versions: dict[str, str]) -> None:
        """Make staged versions current, all at once; other tables keep theirs."""
        write_text_atomic(self.spark, f"{self.root}/_MANIFEST.json", json.dumps(self.manifest() | versions, sort_keys=True))

    def replace(self, name: str, df: DataFrame, mode: str = "overwrite") -> int:
        """Full refresh of one table (or ``mode='append'``); returns the rows written.

        An empty input keeps the old table and returns 0, so a failed or
        empty extract never wipes a good table. Appending writes the old
        rows and the new ones as the next version, so readers never see a
        half-appended table.
        """
        if mode == "append" and self.exists(name):
            if df.isEmpty():
                return 0
            self.replace_many({name: self.read(name).unionByName(df)})
            return df.count()
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unknown mode {mode!r}")
        return self.replace_many({name: df})[name]

    def replace_many(self, frames: dict[str, DataFrame], checks: dict | None = None, may_be_empty: tuple[str, ...] = ()) -> dict[str, int]:
        """Replace several tables together: all switch, or none does.

        Every frame is written as a new version before the manifest changes.
        ``checks`` maps a table name to a function that inspects the written
        version (a cheap scan of the new files) and raises to abort the whole
        group. A frame with no rows keeps its old table (and reports 0), unless
        it is named in ``may_be_empty``.
        """
        staged: dict[str, str] = {}
        counts: dict[str, int] = {}
        for name, df in frames.items():
            version = self.stage(name, df)
            written = self.spark.read.parquet(f"{self.root}/{name}/{version}")
            if checks and name in checks:
                checks[name](written)
            rows = written.count()
            counts[name] = rows
            if rows > 0 or name in may_be_empty:
                staged[name] = version
        if staged:
            self.switch(staged)
        return counts
