"""Files that tasks write to, and read from, a folder all machines share.

Spark's writers do not cover archive and id formats, so tasks open these files
with pyarrow, which reaches local and mounted folders, HDFS, S3 and GCS. Every
attempt of a task writes a file of its own name and reports it when complete;
only reported files are part of the result, so a lost or repeated task neither
breaks nor doubles anything.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

from ..sources.store import work_root


def new_folder(spark: SparkSession, kind: str) -> str:
    """Full address of a folder for one run below the session's shared folder.

    A shared folder without a scheme is on the cluster's default file system,
    which tasks cannot tell from a local one by its path.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(work_root(spark))
    system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{system.makeQualified(root).toString()}/{kind}-{uuid.uuid4().hex}"


def _opened(name: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it; Spark writes some schemes in its own way."""
    scheme, _, path = name.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme in ("s3a", "s3n") else name)


@contextmanager
def new_file(folder: str, suffix: str):
    """An open file of a fresh name in ``folder``; yields its address and the stream."""
    name = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = _opened(name)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        yield name, out


def open_file(name: str):
    """A written file for reading at any position."""
    system, path = _opened(name)
    return system.open_input_file(path)
