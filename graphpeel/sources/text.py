"""Text-file sources and sinks for vertex and edge lists.

Readers take a file or a folder of files; writers render headerless
``id,name`` and ``src,dst`` lines, optionally as one named file.
"""

from __future__ import annotations

import datetime
import logging
import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphpeel.functions.columns import csv_fields, field
from graphpeel.sources import fs
from graphpeel.sources.lines import parse_edge_lines, parse_vertex_lines

log = logging.getLogger(__name__)


class LineError(ValueError):
    """Some lines of an input file could not be parsed."""

    def __init__(self, path: str, count: int, sample: list[tuple]):
        self.count = count
        self.sample = sample
        super().__init__(f"{count} bad line(s) in {path}, e.g. {sample}")


def _lines(spark: SparkSession, path: str, header: bool) -> DataFrame:
    # Folders may lie in folders, whatever their names.
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("file_name")
    )
    if not header:
        return lines
    # The header is the first line of the first file by name; every copy of
    # it is dropped.  Only that one line reaches the driver.
    first_file = lines.agg(F.min("file_name")).first()[0]
    if first_file is None:
        return lines
    # The name comes as a URL, and reading takes it as a pattern.
    first = spark.read.text(re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(first_file))).first()
    if first is None:
        return lines
    return lines.where(F.col("value") != F.lit(first[0]))


def _checked(parsed: DataFrame, path: str, sample_size: int = 5) -> DataFrame:
    bad = parsed.where(F.col("reason").isNotNull())
    count = bad.count()
    if count:
        raise LineError(path, count, [tuple(r) for r in bad.select("value", "reason").limit(sample_size).collect()])
    return parsed


def read_vertex_file(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """``(id, name)`` rows from ``id,name`` lines; raise :class:`LineError` on a bad line."""
    parsed = _checked(parse_vertex_lines(_lines(spark, path, header)), path)
    return parsed.select("id", "name")


def read_edge_file(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """``(src, dst, rel)`` rows from ``src,dst`` lines; raise :class:`LineError` on a bad line."""
    parsed = _checked(parse_edge_lines(_lines(spark, path, header)), path)
    return parsed.select("src", "dst", "rel")


def read_report_file(spark: SparkSession, path: str, time: str, header: bool = True) -> DataFrame:
    """``(src, dst, <time>)`` rows from ``src,dst,time`` lines; raise :class:`LineError` on a bad line.

    Times are in UTC unless they say otherwise.
    """
    parsed = parse_edge_lines(_lines(spark, path, header))
    text = field(csv_fields("value"), 2)
    has_zone = text.rlike(r"([+-][0-9]{2}:?[0-9]{2}|Z|UTC)$")
    stamp = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")
    parsed = parsed.withColumn(time, stamp)
    reason = F.coalesce(F.col("reason"), F.when(F.col(time).isNull(), F.lit("bad_time")))
    return _checked(parsed.withColumn("reason", reason), path).select("src", "dst", time)


def writable_name(name) -> "F.Column":
    """True when a label can be written as one unquoted CSV field."""
    col = F.col(name) if isinstance(name, str) else name
    return col.isNotNull() & ~col.rlike("[,\r\n]")


def vertex_lines(vertices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines, rejected)``: ``id,name`` lines, and the ids whose names cannot be written."""
    ok = writable_name("name")
    lines = vertices.where(ok).select(F.concat_ws(",", F.col("id").cast("string"), "name").alias("line"))
    rejected = vertices.where(~ok).select("id", "name")
    return lines, rejected


def write_single_text(lines: DataFrame, path: str, header: str | None = None) -> str:
    """Write one column of lines as exactly one text file at ``path``, after ``header`` if given.

    The upstream plan stays parallel; only the final write runs as one task.
    A file of the same name is replaced; if the new file cannot be moved into
    place the call raises and the old file is gone, as with any replace.
    """
    rows = lines.select(F.col(lines.columns[0]).alias("value"))
    if header is None:
        rows = rows.repartition(1)
    else:
        first = lines.sparkSession.createDataFrame([(header, 0)], "value string, part int")
        rows = first.unionByName(rows.withColumn("part", F.lit(1))).repartition(1).sortWithinPartitions("part").drop("part")
    return _as_one_file(lines.sparkSession, path, rows.write.text)


def _as_one_file(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Move the one part file that ``write`` leaves in a folder to ``path``."""
    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    write(tmp)
    parts = [n for n in fs.list_names(spark, tmp) if n.startswith("part-")]
    if len(parts) != 1:
        fs.delete(spark, tmp)
        raise OSError(f"expected one part file under {tmp}, found {len(parts)}")
    if fs.exists(spark, path):
        fs.delete(spark, path)
    fs.rename(spark, f"{tmp}/{parts[0]}", path)
    fs.delete(spark, tmp)
    return path


def write_vertices(
    vertices: DataFrame, path: str, single_file: bool = True, header: bool = False
) -> DataFrame:
    """Write ``id,name`` lines; return the vertices left out for their names.

    A name that is null or holds a comma, CR or LF cannot be written as one
    field.  All such vertices go to a table beside the file, which is
    returned; the log names it.  ``header`` adds the first line ``Id,name``.
    """
    lines, rejected = vertex_lines(vertices)
    if single_file:
        write_single_text(lines, path, "Id,name" if header else None)
    else:
        rows = lines.select(F.col("line").alias("value"))
        if header:  # in the first file
            rows = lines.sparkSession.createDataFrame([("Id,name",)], "value string").coalesce(1).unionByName(rows)
        rows.write.mode("overwrite").text(path)
    folder, _, name = path.rpartition("/")
    # Readers of the folder pass over names that begin with an underscore.
    left_out = f"{folder}/_{name}-left-out-{uuid.uuid4().hex[:12]}"
    rejected.write.parquet(left_out)
    rejected = vertices.sparkSession.read.schema(rejected.schema).parquet(left_out)
    if bad := rejected.count():
        log.warning("%d vertices not written to %s: their names cannot be written; see %s", bad, path, left_out)
    return rejected


def write_edges(edges: DataFrame, path: str, single_file: bool = True, header: bool = False) -> None:
    """Write ``src,dst`` lines with ``src <= dst``; ``header`` adds the first line ``IdSrc,IdDst``
    to each file.

    For a single file the ids are gathered as numbers, which take much less room than lines.
    """
    ends = edges.select(F.least("src", "dst").alias("IdSrc"), F.greatest("src", "dst").alias("IdDst"))
    if single_file:
        _as_one_file(edges.sparkSession, path, ends.repartition(1).write.option("header", header).csv)
    else:
        ends.write.mode("overwrite").option("header", header).csv(path)


def local_stamp() -> str:
    """The current local time as yyyyMMdd_HHmmss; a job takes it when it starts."""
    return datetime.datetime.now().strftime("%Y%m%d_%H%M%S")


def save_graph(
    vertices: DataFrame,
    edges: DataFrame,
    out_dir: str,
    stamp: str | None = None,
    single_file: bool = True,
    header: bool = False,
) -> tuple[str, str, DataFrame]:
    """Save a graph as ``<out_dir>/<stamp>-nodes.csv`` and ``<stamp>-edges.csv``.

    ``id,name`` and ``src,dst`` lines, with a header if asked for; same-named
    files are replaced.  ``stamp`` defaults to the current local time as
    yyyyMMdd_HHmmss (:func:`local_stamp`).  With ``single_file=False`` each name is a folder of part
    files, which keeps the write parallel for large results.  Returns the two
    paths and the vertices left out for their names.
    """
    stamp = stamp or local_stamp()
    out = out_dir.rstrip("/")
    nodes_path, edges_path = f"{out}/{stamp}-nodes.csv", f"{out}/{stamp}-edges.csv"
    rejected = write_vertices(vertices, nodes_path, single_file, header)
    write_edges(edges, edges_path, single_file, header)
    return nodes_path, edges_path, rejected
