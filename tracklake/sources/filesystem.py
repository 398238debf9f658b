"""Files written and read by tasks, on the file system that Spark itself would use.

A path without a scheme means the cluster's default file system to Spark but the
worker's own disk to Python. ``resolve`` turns a path into a full URI once, on the
driver; tasks then open that URI through ``pyarrow.fs``, so both sides see the same
files.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI on the file system Spark resolves it to, without a trailing slash."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return normal_uri(fs.makeQualified(hpath).toString())


def normal_uri(uri: str) -> str:
    """``file:/a`` (Hadoop's spelling) as ``file:///a``; no trailing slash."""
    return re.sub(r"^file:/+", "file:///", uri).rstrip("/")


def open_uri(uri: str):
    """The ``pyarrow`` file system of a resolved URI and the path inside it."""
    import pyarrow.fs as pafs

    store = re.match(r"[\w.+-]+://[^/]*", normal_uri(uri))
    if not store:
        return pafs.LocalFileSystem(), uri
    # Only the store is read as a URI: a path may hold spaces, accents and percent signs of its own.
    fs, start = pafs.FileSystem.from_uri(store[0] + "/")
    return fs, start.rstrip("/") + normal_uri(uri)[store.end() :]


def open_output(uri: str):
    """An output stream on a resolved URI; its folder is created when missing."""
    fs, inner = open_uri(uri)
    fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return fs.open_output_stream(inner)
