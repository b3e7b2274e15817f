"""Small file-system checks through Hadoop's API, so they work on any store
the cluster uses (HDFS, object stores, local disk)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def size(spark: SparkSession, path: str) -> int:
    """Bytes in a file or in all files of a folder."""
    fs, p = _fs_path(spark, path)
    return fs.getContentSummary(p).getLength()


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished its job commit."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def file_glob(path: str) -> str:
    """A glob matching exactly one file, for sources that want a folder or glob."""
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` (creating its parent); False if ``dst`` exists."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if fs.exists(d):
        return False
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one piece: a temporary file, then a rename."""
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_tmp-{p.getName()}-{uuid.uuid4().hex[:12]}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p) and not fs.exists(p):
        raise IOError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """True when a path glob matches at least one path."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0
