"""Strict parsing of ids and event times, trimming, and rule tagging."""

from __future__ import annotations

import datetime as dt

from quarry.functions.parsing import parse_event_ts, parse_int32, trim_lower, trim_spaces
from quarry.functions.rules import Rule, tag_rules
from pyspark.sql import functions as F


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_int_parsing(spark):
    values = ["12", " 12 ", "007", "+5", "-3", "12.0", "abc", "N/A", "99999999999", "\t12", "1e3", "", None, "12\n"]
    assert one_col(spark, values, parse_int32) == [12, 12, 7, 5, -3, None, None, None, None, None, None, None, None, None]


def test_event_time_parsing(spark):
    utc = dt.timezone.utc
    values = [
        "2025-03-01T10:00:00Z",
        "2025-03-01T10:00:00+05",
        "2025-03-01T10:00:00-0700",
        "2025-03-01T10:00:00+05:30",
        "2025-03-01T10:00:00.123Z",
        "2025-03-01T10:00:00",
        "2025/03/01T10:00:00Z",
        " 2025-03-01T10:00:00Z",
        "not-a-ts",
        "2025-02-30T10:00:00Z",
        None,
    ]
    got = one_col(spark, values, parse_event_ts)
    want = [
        dt.datetime(2025, 3, 1, 10, tzinfo=utc),
        dt.datetime(2025, 3, 1, 5, tzinfo=utc),
        dt.datetime(2025, 3, 1, 17, tzinfo=utc),
    ] + [None] * 8
    assert [g.replace(tzinfo=utc) if g else None for g in got] == want


def test_trimming_keeps_tabs_and_blank(spark):
    assert one_col(spark, ["  Ab C ", "x\t", "   ", None], trim_spaces) == ["Ab C", "x\t", "", None]
    assert one_col(spark, ["  ÉTÉ "], trim_lower) == ["été"]


def test_rules_in_order_and_null_when_none(spark):
    df = spark.createDataFrame([(None, "x"), (1, ""), (2, "co"), (None, None)], "id int, st string")
    rules = [
        Rule("NO_ID", F.col("id").isNull()),
        Rule("BAD_ST", F.col("st").isNotNull() & (F.length("st") != 2)),
    ]
    got = [(r.arr, r.joined) for r in tag_rules(df, rules, "arr", "joined").collect()]
    assert got == [(["NO_ID", "BAD_ST"], "NO_ID,BAD_ST"), (["BAD_ST"], "BAD_ST"), ([], None), (["NO_ID"], "NO_ID")]
