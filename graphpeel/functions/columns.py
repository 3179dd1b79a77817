"""Column expressions shared by the graph operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 64-bit id written in decimal: an optional sign, then ASCII digits only
# (``\z`` is the very end of the text; ``$`` would also accept a final line break).
ID_PATTERN = r"^[+-]?[0-9]+\z"

# Label given to an edge end that has no vertex row.
DEFAULT_LABEL = "default"

# Constant attribute carried by every parsed edge.
EDGE_ATTRIBUTE = "rel"


def low_end(src: str = "src", dst: str = "dst") -> Column:
    """Smaller end of an edge; null when either end is null."""
    s, d = F.col(src), F.col(dst)
    return F.when(s.isNotNull() & d.isNotNull(), F.least(s, d))


def high_end(src: str = "src", dst: str = "dst") -> Column:
    """Larger end of an edge; null when either end is null."""
    s, d = F.col(src), F.col(dst)
    return F.when(s.isNotNull() & d.isNotNull(), F.greatest(s, d))


def edge_ends(src: str = "src", dst: str = "dst") -> Column:
    """Both ends of an edge as one exploded column; a self-loop gives two rows."""
    return F.explode(F.array(F.col(src), F.col(dst)))


def distinct_edge_ends(src: str = "src", dst: str = "dst") -> Column:
    """Each distinct non-null end of an edge once; a self-loop gives one row."""
    return F.explode(
        F.filter(F.array_distinct(F.array(F.col(src), F.col(dst))), lambda x: x.isNotNull())
    )


def csv_fields(value: str = "value") -> Column:
    """Split a line on every comma, with no quoting or trimming, dropping trailing
    empty fields (a blank line keeps one empty field)."""
    return F.split(F.regexp_replace(F.col(value), r",+\z", ""), ",", -1)


def field(fields: Column, position: int) -> Column:
    """Field at a 0-based position, or null when the line is shorter."""
    return F.get(fields, position)


def is_valid_id(text: Column) -> Column:
    """True when ``text`` is a decimal 64-bit id: sign, digits, and in range."""
    return (
        text.isNotNull()
        & text.rlike(ID_PATTERN)
        & text.try_cast("bigint").isNotNull()
    )


def parse_id(text: Column) -> Column:
    """The id a valid field holds; null for an invalid one."""
    return F.when(is_valid_id(text), text.try_cast("bigint"))


def utc_time(ts: Column) -> Column:
    """Clock and calendar in UTC at an instant, to the second, as a time without a zone.

    Counted from the epoch: a detour over the session's local time would
    move instants in the hour that a clock change leaves out.
    """
    seconds = F.make_dt_interval(secs=F.unix_seconds(ts).cast("decimal(18, 6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + seconds


def utc_stamp(ts: Column) -> Column:
    """Format an instant as yyyyMMdd_HHmmss in UTC, whatever the session time zone."""
    return F.translate(utc_time(ts).cast("string"), " -:", "_")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return utc_time(ts).cast("date")


def check_k(k) -> int:
    """Return ``k`` when it is an integer of at least 1, else raise ``ValueError``."""
    if isinstance(k, bool) or not isinstance(k, int):
        raise ValueError(f"k must be an integer >= 1, got {k!r}")
    if k < 1:
        raise ValueError(f"k must be an integer >= 1, got {k!r}")
    return k
