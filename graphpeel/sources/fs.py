"""Small file-system helpers over the Hadoop ``FileSystem`` API.

They go through the session's JVM, so they work for any path Spark can
write to (local, HDFS, object stores) with the cluster's credentials.
They need a classic (non-Connect) session.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(hconf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def delete(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively. Callers pass only paths they created."""
    _fs(spark, path).delete(_path(spark, path), True)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; raise if the file system refuses."""
    if not _fs(spark, src).rename(_path(spark, src), _path(spark, dst)):
        raise OSError(f"could not move {src} to {dst}")


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one step, in place of a file of that name; raise if it cannot be moved."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    source, target = (_fs(spark, p).makeQualified(_path(spark, p)) for p in (src, dst))
    overwrite = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
    overwrite[0] = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), hconf).rename(source, target, overwrite)


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    if not exists(spark, path):
        return []
    return [s.getPath().getName() for s in _fs(spark, path).listStatus(_path(spark, path))]


def write_json(spark: SparkSession, path: str, value) -> None:
    """Write a small JSON document atomically (write aside, then move in place)."""
    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    fs = _fs(spark, tmp)
    out = fs.create(_path(spark, tmp), True)
    try:
        out.write(bytearray(json.dumps(value).encode("utf-8")))
    finally:
        out.close()
    if exists(spark, path):
        delete(spark, path)
    rename(spark, tmp, path)


def read_json(spark: SparkSession, path: str):
    """Read a JSON document written by :func:`write_json`; ``None`` if absent."""
    if not exists(spark, path):
        return None
    fs = _fs(spark, path)
    stream = fs.open(_path(spark, path))
    jvm = spark.sparkContext._jvm
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return json.loads("\n".join(lines))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory;
    iterative jobs write their per-step tables under it so that they survive
    the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; iterative graph jobs "
            "write their intermediate tables there"
        )
    return root.rstrip("/")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``, replacing one of the same name."""
    _fs(spark, path).create(_path(spark, path), True).close()
