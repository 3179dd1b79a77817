"""Parse raw comma-separated vertex and edge lines.

Lines arrive as rows ``(…by, file_name, line_no, value, …)``: one row per
text line, grouped by ``by`` (for instance one group per uploaded export).
The rules are those of a plain Java reader:

* the header is line 1 of the group's first file (smallest ``file_name``);
  every line equal to it, in any file of the group, is dropped, so
  concatenated files load cleanly;
* a line is split on every ``,`` with no quoting or trimming, and trailing
  empty fields are dropped;
* an id is an optional sign and ASCII digits, within signed 64-bit range;
* a vertex line needs an id and a second field (the label, verbatim); an
  edge line needs two ids; further fields are ignored.

A group with any bad line is a failed read: it yields no rows, and its bad
lines are listed with a reason instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphpeel.functions import EDGE_ATTRIBUTE, csv_fields, field, is_valid_id, parse_id


def headers(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Header of each group: the value of line 1 of its first file, ``(…by, value)``."""
    first = lines.groupBy(*by).agg(F.min("file_name").alias("file_name"))
    return (
        lines.where(F.col("line_no") == 1)
        .join(first, [*by, "file_name"], "left_semi")
        .select(*by, "value")
        .distinct()
    )


def drop_header(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every line except copies of its group's header, wherever they stand."""
    return lines.join(headers(lines, by), [*by, "value"], "left_anti")


def header_lines(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The lines :func:`drop_header` removes."""
    return lines.join(headers(lines, by), [*by, "value"], "left_semi")


def parse_vertex_lines(lines: DataFrame) -> DataFrame:
    """Add ``id``, ``name`` and ``reason`` (null for a good line) to each line."""
    f = csv_fields("value")
    first, second = field(f, 0), field(f, 1)
    reason = F.when(~is_valid_id(first), F.lit("bad_id")).when(second.isNull(), F.lit("missing_field"))
    return lines.withColumns({"id": parse_id(first), "name": second, "reason": reason})


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Add ``src``, ``dst``, ``rel`` and ``reason`` (null for a good line) to each line."""
    f = csv_fields("value")
    first, second = field(f, 0), field(f, 1)
    reason = (
        F.when(~is_valid_id(first), F.lit("bad_src"))
        .when(second.isNull(), F.lit("missing_field"))
        .when(~is_valid_id(second), F.lit("bad_dst"))
    )
    return lines.withColumns(
        {"src": parse_id(first), "dst": parse_id(second), "rel": F.lit(EDGE_ATTRIBUTE), "reason": reason}
    )


def line_errors(parsed: DataFrame) -> DataFrame:
    """Parsed lines that fail, with their ``reason``."""
    return parsed.where(F.col("reason").isNotNull())


def good_rows(parsed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Parsed lines of the groups whose every line parses."""
    failed = line_errors(parsed).select(*by).distinct()
    if by:
        return parsed.join(failed, [*by], "left_anti").where(F.col("reason").isNull())
    return parsed.where(F.col("reason").isNull())


def read_report(parsed: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per failed group: how many lines failed and the first failing line."""
    first = (
        line_errors(parsed)
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("bad_lines"),
            F.min(F.struct("file_name", "line_no", "value", "reason")).alias("_first"),
        )
    )
    return first.select(
        *by,
        "bad_lines",
        F.col("_first.file_name").alias("first_file"),
        F.col("_first.line_no").alias("first_line_no"),
        F.col("_first.value").alias("first_value"),
        F.col("_first.reason").alias("first_reason"),
    )
