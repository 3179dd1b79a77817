"""Parsing raw comma-separated lines: header copies, splitting and id checks."""

import pytest
from pyspark.sql import functions as F

from graphpeel.functions import csv_fields, utc_date, utc_stamp
from graphpeel.sources.lines import drop_header, parse_edge_lines, parse_vertex_lines


def vertex(spark, value):
    df = spark.createDataFrame([(value,)], "value string")
    return parse_vertex_lines(df).select("id", "name", "reason").first()


@pytest.mark.parametrize(
    "line, want",
    [
        ("1,a,b", (1, "a", None)),
        ('1,"a,b"', (1, '"a', None)),
        ("1, a", (1, " a", None)),
        ("+1,a", (1, "a", None)),
        ("-1,a", (-1, "a", None)),
        ("1,,x", (1, "", None)),
        ("007,a", (7, "a", None)),
        ("1", (1, None, "missing_field")),
        ("1,", (1, None, "missing_field")),
        ("1,,", (1, None, "missing_field")),
        (",a", (None, "a", "bad_id")),
        ("x,a", (None, "a", "bad_id")),
        ("1.0,a", (None, "a", "bad_id")),
        (" 1,a", (None, "a", "bad_id")),
        ("", (None, None, "bad_id")),
        ("9223372036854775808,a", (None, "a", "bad_id")),
        ("-9223372036854775808,a", (-(2**63), "a", None)),
        ("1\n,a", (None, "a", "bad_id")),
    ],
)
def test_vertex_line_cases(spark, line, want):
    got = vertex(spark, line)
    assert (got.id, got.name, got.reason) == want


@pytest.mark.parametrize(
    "line, reason",
    [("1,2", None), ("1,2,3", None), ("x,2", "bad_src"), ("1", "missing_field"), ("1,y", "bad_dst"),
     ("1, 2", "bad_dst"), ("", "bad_src")],
)
def test_edge_line_cases(spark, line, reason):
    df = spark.createDataFrame([(line,)], "value string")
    assert parse_edge_lines(df).first().reason == reason


def test_drop_header_uses_first_file_and_drops_every_copy(spark):
    # Made-up file lines for the test.
    rows = [
        (1, "f-2.csv", 1, "Id,name"),
        (1, "f-1.csv", 1, "Id,name"),
        (1, "f-1.csv", 2, "1,a"),
        (1, "f-2.csv", 2, "Id,name"),
        (1, "f-2.csv", 3, "Id,name "),
        (2, "g-1.csv", 1, "5,x"),
        (2, "g-1.csv", 2, "6,y"),
        (2, "g-1.csv", 3, "5,x"),
    ]
    lines = spark.createDataFrame(rows, "export_id bigint, file_name string, line_no int, value string")
    kept = {(r.export_id, r.value) for r in drop_header(lines, ["export_id"]).collect()}
    # A variant with a trailing space is kept; a file without a header loses
    # its first line and every copy of it.
    assert kept == {(1, "1,a"), (1, "Id,name "), (2, "6,y")}


def test_trailing_commas_go_and_a_carriage_return_stays(spark):
    lines = spark.createDataFrame([("17,a,\r",), ("1,2,,",)], "value string")
    assert [r[0] for r in lines.select(csv_fields()).collect()] == [["17", "a", "\r"], ["1", "2"]]


def test_stamp_is_utc_in_the_hour_a_clock_change_leaves_out(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        instant = spark.range(1).select(F.timestamp_seconds(F.lit(1774751400)).alias("t"))  # 02:30 UTC, 29 March 2026
        row = instant.select(utc_stamp(F.col("t")), utc_date(F.col("t")).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("20260329_023000", "2026-03-29")
